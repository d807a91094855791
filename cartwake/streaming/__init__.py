"""Structured Streaming jobs and utilities to start, resume and monitor them."""
