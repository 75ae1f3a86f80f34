"""Operators that turn a raw text corpus into training data for language models.

This package is optional: nothing else in the library imports it.
"""
