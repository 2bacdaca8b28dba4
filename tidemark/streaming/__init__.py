"""Structured Streaming jobs that ingest source files into bronze and keep running totals."""
