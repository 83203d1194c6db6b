"""Order line ingestion and export: CSV lines, CSV exports, Parquet stores and databases."""
