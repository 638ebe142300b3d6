"""Readers and writers: extract tables, raw CSV files and the star tables."""
