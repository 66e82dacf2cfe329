"""Readers for CSV batch files in landing directories and for raw Parquet tables."""
