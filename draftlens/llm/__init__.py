"""Operators for preparing text corpora: filters, de-duplication, tokenization and scoring."""
