"""Operators that prepare text and embeddings for training language models.

Text operators expect `doc_id` (an integer) and `text` columns; vector operators expect
`vec_id` and `embedding`. The rest of Marquee does not depend on this package.
"""
