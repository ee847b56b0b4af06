"""Structured Streaming ingest of regulator extracts into the stored ledger."""
