"""Readers: Parquet tables, monthly files, CSV, JSON pages and JDBC."""
