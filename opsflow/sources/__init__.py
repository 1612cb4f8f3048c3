"""Data sources: Parquet tables, file directories, Office documents and landed JSON responses."""
