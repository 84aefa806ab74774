"""Structured Streaming jobs: de-duplication, incremental history features,
alerts, streaming scoring and a continuously maintained cut table."""
