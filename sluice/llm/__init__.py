"""Operators for preparing text corpora: cleaning, deduplication, mixing, chat formatting and token files."""
