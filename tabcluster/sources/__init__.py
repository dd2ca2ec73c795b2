"""Readers and writers: Parquet tables, CSV landing files, the shared work folder and saved models."""
