"""Maximum inner product search: find the top-N movies for each query vector.

Brute-force scoring costs O(queries * movies). Both search strategies use score bounds to prune
pairs that cannot reach the top N, and return the same results as brute force.

A *query* is a row of `owner` (a user or movie ID), result limit `n` and `features`. Its *top-N
list* adds the arrays `movie_id` and `score`, sorted by descending score with ties broken by lowest
ID. An *entry* is one row of an exploded list: `owner`, `n`, `rank`, `movie_id`, `score` and the
list's `best_score`.
"""
