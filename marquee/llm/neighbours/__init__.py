"""Embedding search: approximate nearest neighbours and exact maximum inner product search."""
