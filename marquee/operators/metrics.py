"""Metric definitions and aggregate queries for the marts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    desc_nulls_last,
    expr,
    grouping_id,
)

from marquee.sources.tables import Source

# SQL aggregate expressions, keyed by mart and metric name.
METRICS = {
    "mart_users": {
        "user_count": "count(*)",
        "avg_movies_watched": "avg(total_movies_watched)",
    },
    "mart_movies": {
        "genre_count": "count(*)",
        "sum_total_watches": "coalesce(sum(total_watches), 0)",
        "avg_user_rating": "avg(average_user_rating)",
    },
    "mart_user_movie_matrix": {
        "avg_interaction": "avg(interaction_score)",
    },
    "mart_ratings_aggregated": {
        "sum_total_ratings": "coalesce(sum(total_ratings), 0)",
        "avg_rating_agg": "avg(average_rating)",
        "avg_like_percentage": "avg(like_percentage)",
    },
}

# Round to this many decimals when sorting so floating-point summation order cannot affect ranks.
COMPARED_DECIMALS = 9


def metric_columns(mart: str, metrics: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions for the requested metrics of a mart."""
    available = METRICS.get(mart, {})
    if not metrics or not available.keys() >= set(metrics):
        raise ValueError(
            f"{mart} offers the metrics {list(available)}, not {list(metrics)}"
        )
    return [expr(available[name]).alias(name) for name in metrics]


def label_order(labels: Sequence[str]) -> list[Column]:
    """Return sort expressions that order labels by code point, with nulls last."""
    return [asc_nulls_last(label) for label in labels]


def metric_order(metric: str, labels: Sequence[str]) -> list[Column]:
    """Return sort expressions that order by the metric descending and break ties by label."""
    return [desc_nulls_last(F.round(metric, COMPARED_DECIMALS)), *label_order(labels)]


def query_metrics(
    marts: Source,
    mart: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate metrics over the `by` columns. `limit` keeps the top rows by the first metric."""
    agg_exprs = metric_columns(mart, metrics)
    df = marts.read(mart)
    if where is not None:
        df = df.filter(where)
    aggregated = df.groupBy(*by).agg(*agg_exprs)
    return (
        aggregated
        if limit is None
        else aggregated.orderBy(*metric_order(metrics[0], by)).limit(limit)
    )


def drill_down(
    marts: Source, mart: str, metrics: Sequence[str], hierarchy: Sequence[str]
) -> DataFrame:
    """Aggregate metrics at each `depth` of a column hierarchy. Deeper columns are null."""
    grouping_sets = [list(hierarchy[:depth]) for depth in range(1, len(hierarchy) + 1)]
    depth = len(hierarchy) - bit_count(grouping_id())
    return (
        marts.read(mart)
        .groupingSets(grouping_sets, *hierarchy)
        .agg(depth.alias("depth"), *metric_columns(mart, metrics))
        .select("depth", *hierarchy, *metrics)
    )


def overall_metrics(marts: Source) -> DataFrame:
    """Return one row with every metric, each aggregated over its entire mart."""
    per_mart = [
        query_metrics(marts, mart, list(metrics)) for mart, metrics in METRICS.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_mart
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
