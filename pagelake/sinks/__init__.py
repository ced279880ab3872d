"""Sinks for catalog tables and Parquet directories. None of them overwrites or deletes data."""
