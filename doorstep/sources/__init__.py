"""Readers and writers for Parquet inputs, CSV exports, stored tables and published reports."""
