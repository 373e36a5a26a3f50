"""Structured Streaming ingest of wage lines and permit reports as downloads arrive."""
