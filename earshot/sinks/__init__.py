"""Data sinks: CSV exports and incrementally updated Parquet tables."""
