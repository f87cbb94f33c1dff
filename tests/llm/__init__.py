"""Tests of the corpus operators; all texts and personal data in them are made up."""
