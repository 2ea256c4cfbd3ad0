"""Corpus-level deduplication of long substrings and runs of lines."""
