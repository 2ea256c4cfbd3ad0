"""Connected components of a graph of any size, by randomised contraction.

Each node is mapped to a representative: the node with the smallest hash among itself and its
neighbours. On average this removes at least a quarter of the nodes for any topology, so the number
of iterations is logarithmic even for one long chain (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from marquee.functions.graphs import label_components
from marquee.operators.joins import salted_join
from marquee.sources.scratch import materialize

# Graphs with at most this many edges (16 MB) are labelled in a single task.
MAX_LINKS_IN_A_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`: bigint) with a representative of its `component`."""
    return _compute_components(materialize(edges.select("a", "b")), depth=0)


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    if edges.count() <= MAX_LINKS_IN_A_TASK:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_partition, "node long, component long")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    neighbours = symmetric_edges.select("a", explode(array("a", "b")).alias("b"))
    representative = min_by("b", xxhash64("b", lit(depth)))
    representatives = materialize(
        neighbours.groupBy("a").agg(representative.alias("leader"))
    )
    source_mapped = salted_join(edges, representatives, "a").select(
        col("leader").alias("moved"), "b"
    )
    mapped_edges = salted_join(
        source_mapped, representatives.toDF("b", "leader"), "b", like=edges
    )
    contracted = mapped_edges.filter("moved != leader").select(
        least("moved", "leader").alias("a"), greatest("moved", "leader").alias("b")
    )
    labels = _compute_components(materialize(contracted.distinct()), depth + 1)
    labelled = salted_join(
        representatives, labels.toDF("leader", "component"), "leader", "left"
    )
    return materialize(
        labelled.selectExpr("a AS node", "coalesce(component, leader) AS component")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        endpoints = (
            column.to_numpy()
            for column in pa.Table.from_batches(partition_batches).columns
        )
        yield pa.record_batch(
            list(label_components(*endpoints)), names=["node", "component"]
        )
