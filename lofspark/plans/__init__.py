"""Whole runs: staged per-chromosome and genome-wide jobs, exports and stage bookkeeping."""
