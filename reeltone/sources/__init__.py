"""Readers for tables and raw CSV files, and writers for results."""
