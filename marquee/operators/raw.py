"""Build the raw layer: service tables cast to warehouse types, with PII masked."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DecimalType, StructField, TimestampNTZType

from marquee.functions.masking import hash_email, mask_name
from marquee.functions.times import truncate_to_second
from marquee.sources.tables import Source


def mask_users(users: DataFrame) -> DataFrame:
    """Hash emails and mask first and last names. Usernames are public and left unmasked."""
    return users.withColumns(
        {
            "email": hash_email(col("email")),
            "first_name": mask_name(col("first_name")),
            "last_name": mask_name(col("last_name")),
        }
    )


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and booleans to integers, and truncate timestamps to seconds."""
    return df.select(
        *(_normalize_column(field).alias(field.name) for field in df.schema)
    )


def _normalize_column(field: StructField) -> Column:
    column = col(field.name)
    match field.dataType:
        case DecimalType():
            return column.cast("double")
        case BooleanType():
            return column.cast("int")
        case TimestampNTZType():
            return truncate_to_second(column)
        case _:
            return column


@dataclass(frozen=True)
class RawTables:
    """Raw-layer views of a source's tables, computed on demand."""

    source: Source

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named source table, with types normalized and user PII masked."""
        df = self.source.read(name)
        if name == "users":
            df = mask_users(df).drop("updated_at")
        return normalize_types(df)
