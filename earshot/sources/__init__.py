"""Data sources: Parquet tables, folders of saved captures and paginated web services."""
