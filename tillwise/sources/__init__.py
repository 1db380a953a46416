"""Readers of canonical and raw tables: text files, JSON, Parquet and JDBC."""
