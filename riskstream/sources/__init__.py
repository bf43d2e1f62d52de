"""Readers and writers: Parquet tables, CSV, message topics, text and relational databases."""
