"""Structured Streaming sources, idempotent sinks and run helpers."""
