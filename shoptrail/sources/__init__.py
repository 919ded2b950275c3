"""Readers for event CSV files and for directories of Parquet tables."""
