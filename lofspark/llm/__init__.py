"""Corpus preparation for language-model training: filters, de-duplication, scoring, tokens, packing, search."""
