"""Structured Streaming drivers: micro-batch upserts, archives and windowed counts."""
