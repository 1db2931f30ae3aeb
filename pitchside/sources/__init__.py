"""Readers: parquet tables, per-player JSON documents, saved HTML pages."""
