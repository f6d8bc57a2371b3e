"""Structured Streaming jobs of the lake: ingest, refine, aggregate and replay."""
