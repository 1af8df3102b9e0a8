"""Structured Streaming jobs that keep the loaded tables and reports current."""
