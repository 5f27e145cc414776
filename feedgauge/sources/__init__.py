"""Data sources: Parquet stores, SQL databases, landing folders and log folders."""
