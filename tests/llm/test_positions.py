from pyspark.sql.functions import col, lit, sequence

from marquee.llm.positions import with_stored_position
from marquee.sources.scratch import materialize
from tests.llm.corpus import TEXTS_SCHEMA, make_edge_case_texts
from tests.support import assert_same_rows, create_dataframe


def test_positions_follow_write_order_when_files_are_read_out_of_order(spark):
    growing_array = sequence(lit(0), col("id") * 5)
    materialized = materialize(
        spark.range(0, 120, 1, 12).withColumn("values", growing_array)
    )
    assert materialized.first().id > 0
    numbered = with_stored_position(materialized)
    assert_same_rows(
        numbered.select("id", "position"), [(row_id, row_id) for row_id in range(120)]
    )
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().toString()


def test_preserves_columns_of_unmaterialized_edge_case_rows(spark):
    conflicting_columns = ["doc", "file", "row", "size", "stop", "_metadata"]
    docs = create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts()).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    numbered = with_stored_position(docs.withColumn("position", lit("old")))
    assert_same_rows(
        numbered,
        [
            (*row, *conflicting_columns, position)
            for position, row in enumerate(make_edge_case_texts())
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        with_stored_position(create_dataframe(spark, TEXTS_SCHEMA, [])).collect() == []
    )
