"""Readers and writers: declared-schema Parquet tables, headed CSV, GeoJSON."""
