"""Readers and writers: JSON exports, Parquet tables and the lake zones."""
