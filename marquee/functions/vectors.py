"""Vector expressions on `array<double>` columns of known dimension."""

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, expr, lit


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product in index order, unrolled to stay within whole-stage codegen."""
    terms = [f"{left}[{i}] * {right}[{i}]" for i in range(dim)]
    return expr(" + ".join(["0D", *terms]))


def zero_vector(dim: int) -> Column:
    """Return a vector of `dim` zeros."""
    return array_repeat(lit(0.0), dim)


def random_vector(key: str, dim: int, mean: float, seed: int) -> Column:
    """Draw uniform values with the given mean. Unlike `rand`, they depend only on key and seed."""
    scale = 2 * mean / 2**53
    sample_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, {key}, position), 11) * {scale!r}D"
    )
    return expr(f"transform(sequence(1, {dim}), position -> {sample_expr})")
