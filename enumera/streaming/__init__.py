"""Structured Streaming jobs over tables that arrive shard by shard."""
