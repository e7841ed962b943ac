"""Readers for the raw inputs, and the Parquet tables that jobs write to."""
