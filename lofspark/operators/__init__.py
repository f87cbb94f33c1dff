"""DataFrame operators: annotation parsing, LoF selection, counting, cohort and quality checks."""
