"""Incremental jobs that follow growing logs with Structured Streaming."""
