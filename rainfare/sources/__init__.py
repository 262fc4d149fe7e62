"""Storage layer: Parquet tables, message topics and the data lake that resolves their locations."""
