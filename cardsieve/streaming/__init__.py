"""Structured Streaming jobs: the sender, the scorer, file ingest, metrics and retraining."""
