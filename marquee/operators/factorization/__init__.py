"""Non-negative factorization of the zero-filled interaction matrix.

The fit covers every matrix entry, treating missing ones as 0. This differs from Spark's ALS, which
fits either observed entries only or binary preferences. A *sweep* updates all user vectors with
the movie vectors fixed, then all movie vectors, and costs one pass over the nonzero entries per
side.
"""
