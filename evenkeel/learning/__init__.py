"""Distributed training: Spark shards the examples and aggregates the results; NumPy processes one shard at a time."""
