"""Streaming and batch-incremental loads of the raw feed."""
