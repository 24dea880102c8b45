"""Structured Streaming jobs: incremental loads and page landing that survive restarts."""
