"""Readers, writers and exports: raw JSON, landed Parquet, star tables, CSV, catalog, JDBC."""
