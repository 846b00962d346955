"""Readers and writers for Parquet tables, CSV files, wide statistical exports, manifests and job outputs."""
