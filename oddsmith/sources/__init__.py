"""Readers for CSV files, raw uploads and Parquet tables."""
