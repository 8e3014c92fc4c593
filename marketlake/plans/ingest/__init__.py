"""Ingest raw source responses: land JSON snapshots, parse typed rows and infer the schema."""
