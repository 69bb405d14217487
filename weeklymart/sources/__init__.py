"""Readers and writers for Parquet tables, landed objects, CSV stage files and the shared scratch folder."""
