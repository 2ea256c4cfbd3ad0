"""Toxicity model training: example sampling, feature selection and calibration.

Toxicity depends on a few words, while cosine similarity over all words is dominated by topic. Texts
are therefore compared only on terms that discriminate between the labels, as is standard for
nearest-neighbour text classifiers (Yang and Pedersen, "A comparative study on feature selection in
text categorization", 1997).
"""

from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    ln,
    make_valid_utf8,
    min_by,
    size,
    xxhash64,
)

from marquee.functions.arrays import to_matrix, matrix_to_list_array
from marquee.llm.batches import Batches, map_texts, chunk_texts
from marquee.llm.characters import CharacterClasses, character_classes
from marquee.llm.documents import (
    expand_struct_once,
    to_keyed_docs,
    deduplicate_by_key,
    unpack_docs,
)
from marquee.llm.simhash import shingle_hashes
from marquee.llm.toxicity.block_max import BlockMaxIndex
from marquee.llm.toxicity.calibration import Calibration
from marquee.llm.toxicity.model import LabelledExamples, ToxicityModel
from marquee.llm.toxicity.terms import (
    SPARSE_VECTOR_TYPE,
    SparseRows,
    Vocabulary,
    extract_terms,
)
from marquee.sources.scratch import materialize, scratch_space

# A selected term must raise or lower the odds of the label by more than this factor.
MIN_ODDS_RATIO = 5

# Given n candidate terms, a selected term's likelihood ratio must exceed n to this power.
EVIDENCE_POWER = 0.85

# Near-duplicate examples are detected with a bottom-k sketch: hashes kept, and words per shingle.
SKETCH_HASHES = 16
SKETCH_WORDS = 5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` joined by `doc_id` to `labels`, where `toxic` is 0 or 1.

    Training examples are sampled by a hash of the id. Model size is bounded by `max_examples`
    labelled documents, `max_postings` total vector entries and `max_terms` vocabulary terms.
    Inverse document frequencies are computed over all of `docs`. Calibration uses leave-one-out
    votes on the training examples.

    Labels with a null id, an invalid value or no matching document are ignored, and conflicting
    labels resolve to toxic. Each id yields one example. Exact and near duplicates with the same
    label count once, and texts with no words are dropped. With no examples, every text scores
    about 0.12.
    """
    texts = docs.select(
        "doc_id", coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )
    with scratch_space(docs.sparkSession):
        sample = _deduplicate_examples(
            materialize(_sample_labelled_docs(texts, labels, max_examples))
        )
        vocabulary = _select_discriminative_terms(sample, max_terms)
        count_vector = map_texts(
            lambda chunk: vocabulary.count(chunk).to_arrow(), "text", SPARSE_VECTOR_TYPE
        )
        vectorized = materialize(
            sample.select("doc_id", "toxic", count_vector.alias("counts"))
        )
        vectorized = _limit_to_max_postings(vectorized, max_postings)

        idf = _inverse_document_frequencies(texts, vocabulary)
        ids, is_toxic, counts = vectorized.toArrow().sort_by("doc_id").columns
        index = BlockMaxIndex(
            SparseRows.from_arrow(counts.combine_chunks()).tf_idf(idf)
        )
        examples = LabelledExamples(
            ids.to_numpy(), is_toxic.to_numpy(), idf, index, neighbours
        )
        return ToxicityModel(vocabulary, examples, _calibrate(examples, vectorized))


def _sample_labelled_docs(
    texts: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for at most `sample_size` labelled documents."""
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    labelled = to_keyed_docs(texts.join(broadcast(sampled_labels), "doc_id"))
    return unpack_docs(deduplicate_by_key(labelled, ["id"]), doc_id=col("id"))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep examples that have the smallest id, within their label, for most of their sketch hashes.

    Without this, every word in a heavily duplicated text would appear predictive of its label.
    """
    sketch = map_texts(_compute_sketches, "text", "hashes array<long>")
    docs_to_keep = (
        sample.select("doc_id", "toxic", expand_struct_once(sketch))
        .selectExpr(
            "doc_id", "toxic", "size(hashes) AS size", "explode(hashes) AS hash"
        )
        .groupBy("toxic", "hash")
        .agg(F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", "size")
        .count()
        .filter("2 * count > size")
    )
    return sample.join(broadcast(materialize(docs_to_keep.select("doc_id"))), "doc_id")


def _compute_sketches(texts: pa.Array) -> pa.Array:
    hashes_per_text = (
        shingle_hashes(text, SKETCH_WORDS).astype(np.int64)
        for text in texts.to_pylist()
    )
    sketches = pa.array(
        [_sorted_unique(hashes)[:SKETCH_HASHES] for hashes in hashes_per_text],
        pa.list_(pa.int64()),
    )
    return pa.StructArray.from_arrays([sketches], ["hashes"])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Several times faster than the hash-based `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select terms strongly associated with the label, correcting for multiple comparisons."""
    characters = character_classes()
    class_counts = dict(sample.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    count_by_label = partial(_label_frequencies, characters=characters)
    frequencies = materialize(
        sample.mapInArrow(count_by_label, "term binary, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic + clean > 1")
    )

    toxic, clean = col("toxic"), col("clean")
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    gain = split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean))
    odds_ratio = (
        (toxic + 0.5)
        / (clean + 0.5)
        * (n_clean - clean + 0.5)
        / (n_toxic - toxic + 0.5)
    )
    associated_terms = frequencies.filter(F.abs(ln(odds_ratio)) > log(MIN_ODDS_RATIO))
    significant_terms = associated_terms.filter(
        gain > EVIDENCE_POWER * log(1 + frequencies.count())
    )
    top_terms = significant_terms.orderBy(gain.desc(), "term").take(max_terms)
    return Vocabulary(
        pa.array([row.term for row in top_terms], pa.large_binary()), characters
    )


def _log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
    """Return the log-likelihood of the label counts under their empirical class proportions."""

    def n_log_n(count: Column) -> Column:
        return count * ln(greatest(count, lit(1)))

    return (
        n_log_n(toxic_count) + n_log_n(clean_count) - n_log_n(toxic_count + clean_count)
    )


def _label_frequencies(examples: Batches, characters: CharacterClasses) -> Batches:
    """Yield each term's toxic and clean document frequencies for each chunk of examples."""
    for batch in examples:
        for rows in chunk_texts(batch["text"]):
            words, row_idx = extract_terms(batch["text"][rows], characters)
            terms = words.dictionary_encode()
            doc_term_keys = _sorted_unique(row_idx << 32 | terms.indices.to_numpy())
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[
                doc_term_keys >> 32
            ]
            counts = np.bincount(
                2 * (doc_term_keys & 0xFFFFFFFF) + is_toxic,
                None,
                2 * len(terms.dictionary),
            )
            distinct_terms = terms.dictionary.cast(pa.binary())
            yield pa.record_batch(
                {"term": distinct_terms, "toxic": counts[1::2], "clean": counts[::2]}
            )


def _limit_to_max_postings(vectorized: DataFrame, max_postings: int) -> DataFrame:
    """Keep as many examples as fit within `max_postings`, in sampling order."""
    id_hash = xxhash64("doc_id")
    sizes = (
        vectorized.select(id_hash.alias("draw"), size("counts"))
        .toArrow()
        .sort_by("draw")
    )
    hashes, posting_counts = (column.to_numpy() for column in sizes.columns)
    excess_hashes = hashes[np.cumsum(posting_counts) > max_postings]
    return (
        vectorized.filter(id_hash < int(excess_hashes[0]))
        if len(excess_hashes)
        else vectorized
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    vocab_size = len(vocabulary.terms)

    def count_doc_freqs(batches: Batches) -> Batches:
        """Yield document frequencies by term, plus a final row with the total document count."""
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            doc_freqs[vocab_size] += len(batch)
            for rows in chunk_texts(batch["text"]):
                terms = vocabulary.count(batch["text"][rows]).terms
                doc_freqs[:vocab_size] += np.bincount(terms, minlength=vocab_size)[
                    :vocab_size
                ]
        yield pa.record_batch(
            {"term": np.arange(vocab_size + 1), "holders": doc_freqs}
        ).filter(doc_freqs > 0)

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[vocab_size]) / (1 + doc_freqs[:vocab_size]))


def _calibrate(examples: LabelledExamples, vectorized: DataFrame) -> Calibration:
    def leave_one_out(batches: Batches) -> Batches:
        for batch in batches:
            held_out_rows = np.searchsorted(examples.ids, batch["doc_id"].to_numpy())
            votes, _ = examples.vote(
                SparseRows.from_arrow(batch["counts"]), held_out_rows
            )
            yield pa.record_batch(
                {
                    "row": held_out_rows,
                    "votes": matrix_to_list_array(votes.astype(float)),
                }
            )

    votes_table = vectorized.mapInArrow(
        leave_one_out, "row long, votes array<double>"
    ).toArrow()
    return Calibration.fit(
        to_matrix(votes_table.sort_by("row")["votes"], 2), examples.toxic
    )
