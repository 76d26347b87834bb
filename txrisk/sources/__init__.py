"""Readers and writers for tables, CSV files, uploads, saved models and scratch data."""
