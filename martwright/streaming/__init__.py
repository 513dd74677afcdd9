"""Structured Streaming versions of the batch loads. Every sink is idempotent, so micro-batches can be replayed."""
