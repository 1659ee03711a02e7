"""Readers for the station network's Parquet tables and for raw semicolon-separated files."""
