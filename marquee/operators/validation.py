"""Validation rules for write requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from marquee.functions.ratings import MAX_STARS, MIN_STARS
from marquee.operators.joins import flag_unknown

# Maximum length, in characters, of each string column in the user table.
MAX_LENGTHS = {
    "username": 100,
    "email": 255,
    "first_name": 100,
    "last_name": 100,
    "city": 100,
    "state": 2,
    "country": 100,
}


class ValidationRule(NamedTuple):
    """A SQL predicate that rejects a request, with the reason and column to report."""

    reason: str
    column: str
    broken_if: str


def _not_null_rules(*columns: str) -> list[ValidationRule]:
    return [
        ValidationRule("missing_field", name, f"{name} IS NULL") for name in columns
    ]


def _max_length_rule(column: str, max_length: int) -> ValidationRule:
    return ValidationRule(
        "too_long", column, f"{column} IS NOT NULL AND length({column}) > {max_length}"
    )


# Each feed's rules in order of precedence. NaN sorts above every number, so it is out of range.
ROW_RULES = {
    "signup": [
        *_not_null_rules(
            "username", "email", "first_name", "last_name", "city", "state"
        ),
        *(_max_length_rule(column, length) for column, length in MAX_LENGTHS.items()),
    ],
    "watch": _not_null_rules("user_id", "movie_id"),
    "rating": [
        *_not_null_rules("user_id", "movie_id", "rating"),
        ValidationRule(
            "out_of_range", "rating", f"rating NOT BETWEEN {MIN_STARS} AND {MAX_STARS}"
        ),
    ],
}


def validate_rows(requests: DataFrame, feed: str) -> DataFrame:
    """Add the `reason` and `column_name` of the first failed row rule, or nulls if all pass."""
    rules = ROW_RULES[feed]
    reason_cases = " ".join(
        f"WHEN {rule.broken_if} THEN '{rule.reason}'" for rule in rules
    )
    column_cases = " ".join(
        f"WHEN {rule.broken_if} THEN '{rule.column}'" for rule in rules
    )
    return requests.selectExpr(
        "*",
        f"CASE {reason_cases} END AS reason",
        f"CASE {column_cases} END AS column_name",
    )


def filter_valid_rows(requests: DataFrame, feed: str) -> DataFrame:
    """Return requests that pass all row rules, using a filter that allows predicate pushdown."""
    return requests.filter(
        " AND ".join(f"NOT ({rule.broken_if})" for rule in ROW_RULES[feed])
    )


def flag_missing_parents(
    df: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add `user_missing` and `movie_missing` flags for non-null foreign keys with no parent row."""
    flagged = flag_unknown(df, users, "user_id", "user_missing")
    return flag_unknown(flagged, movies, "movie_id", "movie_missing", like=df)


def with_rejection_reason(
    requests: DataFrame, feed: str, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each watch or rating request, or null if it is valid."""
    reason = coalesce(
        "reason",
        when(col("user_missing"), "unknown_user"),
        when(col("movie_missing"), "unknown_movie"),
    )
    flagged = validate_rows(flag_missing_parents(requests, users, movies), feed)
    return flagged.select(*requests.columns, reason.alias("reason"))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the validated requests that have no rejection `reason`."""
    return validated.filter("reason IS NULL").drop("reason", "column_name")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the validated requests that have a rejection `reason`."""
    return validated.filter("reason IS NOT NULL")
