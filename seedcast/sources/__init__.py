"""Readers for tables, VCF files, trait files and training logs."""
