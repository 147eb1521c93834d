"""Structured Streaming jobs. Each applies the batch operators to micro-batches, so streaming and batch results match."""
