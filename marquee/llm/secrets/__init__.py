"""Detect passwords, keys and tokens in text."""
