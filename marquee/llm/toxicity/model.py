"""Toxicity scoring by k-nearest neighbours, using TF-IDF cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from marquee.functions.arrays import to_list_array
from marquee.llm.batches import map_texts
from marquee.llm.documents import with_struct_fields
from marquee.llm.toxicity.block_max import BlockMaxIndex
from marquee.llm.toxicity.calibration import Calibration
from marquee.llm.toxicity.terms import SparseRows, Vocabulary

_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, toxic: boolean, similarity: double>>"


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled documents, sorted by id, for k-NN voting with k = `neighbours`."""

    ids: np.ndarray
    toxic: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    neighbours: int

    def vote(
        self, term_counts: SparseRows, excluded_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's non-toxic and toxic vote totals and the neighbours that voted.

        Votes are weighted by squared cosine similarity. `excluded_rows` optionally gives one
        example row per text to exclude from its neighbours.
        """
        excluded_rows = (
            np.full(term_counts.size, -1) if excluded_rows is None else excluded_rows
        )
        text_indices, rows, similarities = self.index.nearest(
            term_counts.tf_idf(self.idf), self.neighbours, excluded_rows
        )
        votes = np.bincount(
            2 * text_indices + self.toxic[rows], similarities**2, 2 * term_counts.size
        )
        neighbours = pa.StructArray.from_arrays(
            [self.ids[rows], self.toxic[rows], similarities],
            ["doc_id", "toxic", "similarity"],
        )
        evidence = to_list_array(
            neighbours, np.bincount(text_indices, minlength=term_counts.size)
        )
        return votes.reshape(-1, 2), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """The model trained by `fit_toxicity`, which bounds its size. It is copied to every task."""

    vocabulary: Vocabulary
    examples: LabelledExamples
    calibration: Calibration

    def judge(self, text: Column | str) -> Column:
        """Return a struct of `score` and `evidence`, computed independently for each text."""
        return map_texts(self._judge, make_valid_utf8(text), _PREDICTION_SCHEMA)

    def _judge(self, texts: pa.Array) -> pa.Array:
        votes, evidence = self.examples.vote(self.vocabulary.count(texts))
        scores = self.calibration.probability(votes)
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and the `evidence` for it.

    The evidence lists the nearest examples by descending similarity, with ties broken by id. A
    text that shares no term with any example, such as a null or empty one, has no evidence and
    gets the score of a tied vote. Rows are scored independently without a shuffle, so ids and
    duplicates do not affect the result. Other columns pass through unless they share a name with
    an output column. Empty input returns no rows.
    """
    return with_struct_fields(docs, model.judge("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    return docs.filter(model.judge("text")["score"] < threshold)
