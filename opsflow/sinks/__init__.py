"""Data sinks: Parquet tables, text reports, CSV exports and import workbooks."""
