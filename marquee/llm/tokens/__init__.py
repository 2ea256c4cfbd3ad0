"""Tokenization with pretrained vocabularies: WordPiece token counts and byte-level BPE."""
