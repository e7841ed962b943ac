"""Ingestion pipeline: convert browser activity to requests, then to stream records, then to table rows."""
