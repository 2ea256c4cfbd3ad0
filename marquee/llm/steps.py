"""Run multi-step jobs without accumulating intermediate files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.batches import configure_arrow_batch_size
from marquee.sources.scratch import materialize_and_clean_up

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_steps(spark: SparkSession, build_result: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate output.

    Once a step is materialized, recovery starts from its table. Spark is therefore configured to
    delete the step's shuffle files at that point instead of waiting for garbage collection.
    """
    configure_arrow_batch_size(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_and_clean_up(spark, build_result)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
