"""Parquet and JDBC sinks with idempotent writes."""
