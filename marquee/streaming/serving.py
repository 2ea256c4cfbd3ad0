"""Streaming job that serves recommendation requests."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marquee.operators.recommend import Recommender, filter_recommendation_requests
from marquee.sources.model_store import ModelStore
from marquee.sources.scratch import Workspace
from marquee.sources.store import Snapshot
from marquee.streaming.job import Changes, StreamJob
from marquee.streaming.live_table import PROCESSED_REQUESTS, LiveTable

RESPONSES = LiveTable(
    "responses",
    "seq BIGINT, user_id BIGINT, rank INT, movie_id BIGINT, score DOUBLE, source STRING",
)


@dataclass(kw_only=True)
class RecommendationStream(StreamJob):
    """Serves each request once. Every micro-batch uses the latest completed run in `models`."""

    models: ModelStore
    _recommender: Recommender | None = field(default=None, init=False)
    _workspace: Workspace | None = field(default=None, init=False)

    def stream(self) -> DataFrame:
        return filter_recommendation_requests(self.feeds.stream("read_requests"))

    def changes(self, batch: DataFrame, snapshot: Snapshot) -> Changes:
        movies, ratings, watched = map(
            self.source.read, ["movies", "ratings", "watched_movies"]
        )
        requests = PROCESSED_REQUESTS.unseen(batch, snapshot)
        responses = self._current_recommender().answer(
            requests, movies, ratings, watched
        )
        return {RESPONSES: responses, PROCESSED_REQUESTS: requests}

    def result(self) -> DataFrame:
        return RESPONSES.read(self.target.snapshot())

    def _current_recommender(self) -> Recommender:
        """Return the cached recommender, rebuilding it only when a newer model run is available."""
        model = self.models.latest_if_readable()
        if self._recommender is None or self._recommender.model.run_id != model.run_id:
            if self._workspace is not None:
                self._workspace.discard()
            self._recommender, self._workspace = None, Workspace(self.target.spark)
            with self._workspace.in_use():
                self._recommender = Recommender(model)
        return self._recommender
