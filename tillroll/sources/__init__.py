"""Readers and writers: CSV files, Parquet folders, keyed tables and relational databases."""
