"""Hash-partitioned vector shards: one row per `part`, holding its sorted ids and their vectors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from marquee.functions.arrays import (
    pack_arrays,
    to_matrix,
    matrix_to_list_array,
    unpack,
)

SHARD_SCHEMA = "part INT, vectors BINARY"


def shard_id(key: str, num_shards: int) -> Column:
    """Hash the `key` column to a shard id."""
    return pmod(xxhash64(key), lit(num_shards)).cast("int")


def pack_shards(vectors: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Pack a DataFrame of ids and `features` into one row per shard."""
    key = vectors.columns[0]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        packed = pack_arrays(
            table[key].to_numpy(), to_matrix(table["features"], length)
        )
        return pa.table({"part": table["part"][:1], "vectors": [packed]})

    sharded = vectors.withColumn("part", shard_id(key, num_shards)).repartitionById(
        num_shards, "part"
    )
    return sharded.groupBy("part").applyInArrow(pack_shard, SHARD_SCHEMA)


def unpack_shards(shards: DataFrame, key: str) -> DataFrame:
    """Unpack shards into one row per id. The inverse of `pack_shards`."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in map(unpack, batch["vectors"]):
                yield pa.record_batch(
                    {key: ids, "features": matrix_to_list_array(vectors)}
                )

    return shards.select("vectors").mapInArrow(
        unpack_batches, f"{key} BIGINT, features ARRAY<DOUBLE>"
    )
