"""Toxicity scoring by k-nearest-neighbour voting over labelled examples."""
