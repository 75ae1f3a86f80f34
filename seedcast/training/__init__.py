"""Distributed model fitting."""
