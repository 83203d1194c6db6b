"""Data quality checks for a raw extract: duplicates, dates, missing values and outliers."""
