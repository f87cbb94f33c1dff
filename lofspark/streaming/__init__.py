"""Incremental ingestion of shard deliveries with Structured Streaming."""
