"""Structured Streaming ingest and marts, restartable from their checkpoints."""
