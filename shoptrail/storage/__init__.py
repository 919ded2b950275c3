"""Storage layer: scratch tables and Parquet tables with atomic commits."""
