"""Column-level building blocks: vocabularies, annotation and genotype expressions."""
