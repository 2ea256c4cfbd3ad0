"""Command-line interface with one subcommand per job."""

import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.times import utc_now
from marquee.operators.audits import row_counts
from marquee.operators.factorization.fit import FitSettings
from marquee.operators.recommend import DEFAULT_LIST_LENGTH
from marquee.plans import increments, writes
from marquee.plans.analyst_sql import run_query
from marquee.plans.dashboard import publish_dashboard
from marquee.plans.refresh import refresh
from marquee.plans.serving import publish_recommendations
from marquee.plans.training import train_model
from marquee.plans.warehouse import (
    Warehouse,
    build_marts,
    load_raw,
    stored_tables,
    take_census,
)
from marquee.plans.warm_start import warm_start
from marquee.queries.index import discover_queries
from marquee.session import build_session
from marquee.sources.database import Database
from marquee.sources.model_store import ModelStore
from marquee.sources.store import Snapshot, TableStore
from marquee.sources.tables import ParquetSource, Source, Tables
from marquee.streaming.marts import InteractionStream, RatingsMartStream
from marquee.streaming.monitors import (
    MostWatchedStream,
    RejectMonitorStream,
    WatchToRatingStream,
)
from marquee.streaming.serving import RecommendationStream
from marquee.streaming.tables import LiveSource, RatingStream, SignupStream, WatchStream

STREAMS = {
    "signups": SignupStream,
    "watches": WatchStream,
    "ratings": RatingStream,
    "ratings-mart": RatingsMartStream,
    "interactions": InteractionStream,
    "most-watched": MostWatchedStream,
    "reject-monitor": RejectMonitorStream,
    "watch-to-rating": WatchToRatingStream,
}

BATCH_WRITES = {
    "signup": writes.apply_signups,
    "watch": writes.apply_watches,
    "rating": writes.apply_ratings,
}

OPTIONS = {
    "--source": {
        "required": True,
        "help": "the service's tables: a folder, a store or a JDBC URL",
    },
    "--live": {
        "action": "append",
        "default": [],
        "help": "a stream's store whose table replaces that of the source; may be repeated",
    },
    "--jdbc-settings": {
        "type": Path,
        "help": "a TOML file of connection properties, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "how many tasks may read a table of the database at once",
    },
    "--feeds": {"required": True, "help": "the folder of the request feeds"},
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--models": {"required": True, "help": "a model store, such as <warehouse>/model"},
    "--target": {"required": True, "help": "the store to publish to"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the job's time in UTC (default: now)",
    },
    "--components": {
        "type": int,
        "help": "the length of the vectors (default: up to 10)",
    },
    "--sweeps": {
        "type": int,
        "default": 10,
        "help": "how many passes to make over the matrix",
    },
    "--length": {
        "type": int,
        "default": DEFAULT_LIST_LENGTH,
        "help": "movies per list",
    },
    "--genre": {"action": "append", "help": "show only this genre; may be repeated"},
    "--title": {"action": "append", "help": "show only this title; may be repeated"},
    "--every": {"help": "keep running with a batch this often, such as '1 minute'"},
    "statement": {"help": "a query in Spark SQL"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "folder": {"help": "the folder of the service's tables, feeds and model store"},
    "feed": {"choices": BATCH_WRITES},
    "job": {"choices": STREAMS},
}

# Options shared by every command that reads the service's tables.
SOURCE = "--source --live --jdbc-settings --connections"


def open_data_source(spark: SparkSession, args: Namespace) -> Source:
    """Open `--source` as a JDBC database, a table store or a plain Parquet directory."""
    location = args.source
    if location.startswith("jdbc:"):
        settings = (
            tomllib.loads(args.jdbc_settings.read_text()) if args.jdbc_settings else {}
        )
        properties = {name: str(value) for name, value in settings.items()}
        return Database(spark, location, properties, args.connections)
    store = TableStore(spark, location)
    return store if store.snapshot().version else ParquetSource(spark, location)


class Commands:
    """Subcommand handlers. Each returns a DataFrame to display or the snapshot it published."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args
        self.as_of = getattr(args, "as_of", None) or utc_now()

    @property
    def source(self) -> Source:
        stream_stores = [TableStore(self.spark, path) for path in self.args.live]
        return LiveSource(open_data_source(self.spark, self.args), stream_stores)

    @property
    def feeds(self) -> ParquetSource:
        return ParquetSource(self.spark, self.args.feeds)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.args.models)

    @property
    def target(self) -> TableStore:
        return TableStore(self.spark, self.args.target)

    def refresh(self) -> DataFrame:
        """Run the daily job: load, transform and train."""
        return refresh(self.source, self.warehouse, self.as_of)

    def load(self) -> Snapshot:
        """Replace the raw layer with masked copies of the service's tables."""
        return load_raw(self.source, self.warehouse)

    def transform(self) -> Snapshot:
        """Rebuild the marts from the raw layer."""
        return build_marts(self.warehouse, self.as_of)

    def train(self) -> DataFrame | None:
        """Train on the interaction mart and register the model."""
        matrix = self.warehouse.analytics.read("mart_user_movie_matrix")
        models = self.warehouse.models
        model = train_model(
            matrix, models, self.as_of, FitSettings(self.args.components)
        )
        return None if model is None else models.of_run("training_runs", model.run_id)

    def warm_start(self) -> DataFrame:
        """Refine the latest model with a few sweeps; repeat with the same time to resume."""
        models = self.warehouse.models
        matrix = self.warehouse.analytics.read("mart_user_movie_matrix")
        return warm_start(models.latest(), matrix, models, self.as_of, self.args.sweeps)

    def recommend(self) -> DataFrame:
        """Publish a list of recommendations for every user."""
        return publish_recommendations(
            self.source, self.models, self.target, self.args.length
        )

    def dashboard(self) -> Snapshot:
        """Publish the six charts."""
        filter_args = {"genre": self.args.genre, "title": self.args.title}
        filters = {column: values for column, values in filter_args.items() if values}
        return publish_dashboard(self.warehouse.analytics, self.target, filters)

    def census(self) -> DataFrame:
        """Count the rows of every table in every layer."""
        return take_census(self.source, self.warehouse)

    def sql(self) -> DataFrame:
        """Run a read-only query on the staging views and marts."""
        return run_query(self.warehouse, self.args.statement)

    def query(self) -> DataFrame:
        """Run one of the ready-made queries on a folder of Parquet tables."""
        return discover_queries()[self.args.name](self.spark, self.args.folder)

    def copy(self) -> Snapshot:
        """Copy the service's tables, unmasked, into a store that the write jobs can change."""
        return self.target.publish(Tables.of(self.source)._asdict())

    def screen(self) -> Snapshot:
        """Split the write feeds into passing and quarantined requests."""
        return writes.quarantine_invalid_requests(self.feeds, self.target)

    def apply(self) -> Snapshot:
        """Apply one feed's requests as a batch."""
        requests = self.feeds.read(f"{self.args.feed}_requests")
        return BATCH_WRITES[self.args.feed](
            self.source, requests, self.target, self.as_of
        )

    def delete(self) -> Snapshot:
        """Delete the requested users and movies with their watches and ratings."""
        return writes.apply_deletes(
            self.source, self.feeds.read("delete_requests"), self.target
        )

    def update_mart(self) -> DataFrame:
        """Merge watch and rating requests into the stored movie mart."""
        return increments.update_movie_mart(
            self.source, self.feeds, self.warehouse.analytics
        )

    def recover(self) -> Snapshot:
        """Replay all write feeds onto a backup and rebuild the marts."""
        return writes.recover(
            self.source, self.feeds, self.target, self.warehouse, self.as_of
        )

    def stream(self) -> DataFrame:
        """Run or resume a streaming job."""
        job = STREAMS[self.args.job](
            self.source, self.feeds, self.target, self.args.as_of
        )
        job.start(self.args.every).awaitTermination()
        return job.result()

    def serve(self) -> DataFrame:
        """Answer requests for recommendations as they arrive."""
        job = RecommendationStream(
            self.source, self.feeds, self.target, models=self.models
        )
        job.start(self.args.every).awaitTermination()
        return job.result()


ARGUMENTS: dict[Callable, str] = {
    Commands.refresh: f"{SOURCE} --warehouse --as-of",
    Commands.load: f"{SOURCE} --warehouse",
    Commands.transform: "--warehouse --as-of",
    Commands.train: "--warehouse --as-of --components",
    Commands.warm_start: "--warehouse --as-of --sweeps",
    Commands.recommend: f"{SOURCE} --models --target --length",
    Commands.dashboard: "--warehouse --target --genre --title",
    Commands.census: f"{SOURCE} --warehouse",
    Commands.sql: "--warehouse statement",
    Commands.query: "name folder",
    Commands.copy: f"{SOURCE} --target",
    Commands.screen: "--feeds --target",
    Commands.apply: f"feed {SOURCE} --feeds --target --as-of",
    Commands.delete: f"{SOURCE} --feeds --target",
    Commands.update_mart: f"{SOURCE} --feeds --warehouse",
    Commands.recover: f"{SOURCE} --feeds --target --warehouse --as-of",
    Commands.stream: f"job {SOURCE} --feeds --target --as-of --every",
    Commands.serve: f"{SOURCE} --feeds --models --target --every",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="marquee")
    parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in ARGUMENTS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **OPTIONS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    result = args.command(
        Commands(SparkSession.getActiveSession() or build_session(), args)
    )
    if isinstance(result, Snapshot):
        result = row_counts({"published": stored_tables(result)}).drop("layer")
    if result is not None:
        result.show(args.show, truncate=40)
