"""Readers and typed scans of raw shard lines and headers."""
