"""Structured Streaming stages: ingest, enrichment, dashboards and live statistics."""
