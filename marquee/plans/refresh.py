"""Daily refresh pipeline, from the service tables to a registered model."""

from datetime import datetime

from pyspark.sql import DataFrame

from marquee.operators.audits import row_counts
from marquee.plans.training import train_model
from marquee.plans.warehouse import Warehouse, build_marts, load_raw, stored_tables
from marquee.session import create_empty_df
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Source

MODEL_TABLES = ("user_factors", "movie_factors", "training_runs")


def refresh(source: Source, warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Load the raw layer, rebuild the marts, train a model and return the output row counts.

    Each stage publishes atomically, and a failure aborts the job. Training therefore never uses
    stale marts, and an interrupted job is safe to rerun.
    """
    raw = load_raw(source, warehouse)
    marts = build_marts(warehouse, as_of)
    model = train_model(marts.read("mart_user_movie_matrix"), warehouse.models, as_of)

    def read_model_table(name: str) -> DataFrame:
        if model is None:
            return create_empty_df(warehouse.spark, SCHEMAS[name])
        return warehouse.models.of_run(name, model.run_id)

    return row_counts(
        {
            "raw": stored_tables(raw),
            "analytics": stored_tables(marts),
            "model": {name: read_model_table(name) for name in MODEL_TABLES},
        }
    )
