"""Column expressions for storing, averaging and scoring ratings and likes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, floor, lit, rint, when

# The rating scale, and the minimum rating that counts as a like when there is no explicit flag.
MIN_STARS = 1
MAX_STARS = 5
LIKED_FROM_STARS = 4

# Weights of the rating and the liked flag in the interaction score.
RATING_WEIGHT = 0.7
LIKED_WEIGHT = 0.3


def interaction_score(rating: Column, liked: Column) -> Column:
    """Compute a weighted score of a user's interest in a movie; `liked` is 1 or 0."""
    return rating * RATING_WEIGHT + liked * LIKED_WEIGHT


def round_rating(raw_rating: Column) -> Column:
    """Round a rating's decimal value half up to one place, so 4.35 becomes 4.4.

    As a double, 4.35 is slightly below its decimal value. Comparing against the double nearest
    to the midpoint is exact and much cheaper than converting to decimal.
    """
    floor_tenths = floor(raw_rating * 10)
    return (floor_tenths + (raw_rating >= (2 * floor_tenths + 1) / 20).cast("int")) / 10


def to_stored_rating(raw_rating: Column) -> Column:
    """Apply `round_rating` and cast to the decimal type used by the ratings table."""
    tenths = to_tenths(round_rating(raw_rating)).cast("decimal(2,0)")
    return (tenths * lit(Decimal("0.1"))).cast("decimal(2,1)")


def default_liked(liked: Column, raw_rating: Column) -> Column:
    """Fill a null `liked` flag from the unrounded rating, so 3.96 does not count as liked."""
    return coalesce(liked, raw_rating >= LIKED_FROM_STARS)


def to_tenths(rating: Column) -> Column:
    """Convert a stored rating to integer tenths, so sums do not depend on row order."""
    return rint(rating.cast("double") * 10).cast("bigint")


def scale_to_stars(score: Column, max_score: Column) -> Column:
    """Rescale a score so that `max_score`, if positive, maps to `MAX_STARS`."""
    return when(max_score > 0, score / max_score * MAX_STARS).otherwise(score)


def exact_ratio(total: Column, count: Column) -> tuple[Column, Column]:
    """Return `total / count` to 34 decimal places as two integers. Supports ratios up to 90.

    Doubles cannot always distinguish two means of a hundred million ratings each.
    """
    scale_factor = lit(10**17).cast("decimal(18,0)")
    scaled = total.cast("decimal(19,0)") * scale_factor
    remainder = (scaled % count).cast("decimal(19,0)") * scale_factor
    return call_function("div", scaled, count), call_function("div", remainder, count)
