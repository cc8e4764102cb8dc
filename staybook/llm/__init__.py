"""Operators for preparing text corpora: archives, cleaning, de-duplication and scoring."""
