"""Readers: parquet tables by name, text scans and file inventories."""
