"""Sequential id assignment for new rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marquee.operators.ordering import with_rank


def greatest_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum existing id, or 0 if the table is empty."""
    return df.agg(F.max(id_col)).first()[0] or 0


def assign_ids(new_rows: DataFrame, id_col: str, last_id: int) -> DataFrame:
    """Assign consecutive ids in `seq` order, starting at `last_id + 1`."""
    return with_rank(new_rows, ["seq"], name=id_col).withColumn(
        id_col, col(id_col) + last_id
    )
