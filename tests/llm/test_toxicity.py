import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.batches import sizes_to_offsets
from marquee.llm.toxicity.block_max import BlockMaxIndex
from marquee.llm.toxicity.calibration import Calibration
from marquee.llm.toxicity.fitting import fit_toxicity
from marquee.llm.toxicity.model import drop_toxic, score_toxicity
from marquee.llm.toxicity.terms import SparseRows
from tests.llm.corpus import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    replace_random_words,
    is_held_out,
    make_labelled_texts,
    make_edge_case_texts,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe


def to_sparse_tf_idf(counts: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(counts)
    unweighted = SparseRows(
        sizes_to_offsets((counts > 0).sum(axis=1)), terms, counts[rows, terms]
    )
    return unweighted.tf_idf(np.linspace(1, 3, counts.shape[1]))


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 700), st.integers(1, 30))
def test_nearest_neighbors_match_brute_force(seed, num_rows, num_terms):
    vectors = to_sparse_tf_idf(
        np.random.default_rng(seed).poisson(0.15, (num_rows, num_terms)).astype(float)
    )
    dense = np.zeros((num_rows, num_terms))
    dense[vectors.owners(), vectors.terms] = vectors.weights
    query_ids, neighbor_ids, similarities = BlockMaxIndex(vectors).nearest(
        vectors, 5, np.arange(num_rows)
    )
    for query_id in range(min(num_rows, 25)):
        scores = sum(
            dense[:, term] * dense[query_id, term] for term in range(num_terms)
        )
        scores[query_id] = 0
        top_k = [row for row in np.argsort(-scores, kind="stable")[:5] if scores[row]]
        assert neighbor_ids[query_ids == query_id].tolist() == top_k
        assert similarities[query_ids == query_id] == pytest.approx(scores[top_k])


def test_index_prunes_most_blocks(monkeypatch):
    counts = np.random.default_rng(0).poisson(0.05, (12_800, 30)).astype(float)
    scanned_blocks = []
    original = BlockMaxIndex._cosines

    def spy_on_cosines(self, query_vectors, query_ids, blocks):
        scanned_blocks.extend(blocks)
        return original(self, query_vectors, query_ids, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_cosines", spy_on_cosines)
    BlockMaxIndex(to_sparse_tf_idf(counts)).nearest(
        to_sparse_tf_idf(counts[:100]), 5, np.arange(100)
    )
    assert len(scanned_blocks) < 0.15 * 100 * 200


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    votes = rng.lognormal(-2, 2, (20_000, 2))
    is_toxic = rng.random(20_000) < Calibration(0.1, 2.5, 1).probability(votes)
    assert Calibration.fit(votes, is_toxic) == pytest.approx((0.1, 2.5, 1), rel=0.1)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the labelled texts, plus toxic near-duplicates and unusable labels."""
    texts, labels = make_labelled_texts()
    toxic_text = f"{generate_text('rant', 300)} teapot {TOXIC_WORDS[0]}"
    texts += [
        (doc_id, replace_random_words(toxic_text, doc_id, 1))
        for doc_id in range(5000, 5040)
    ] + make_edge_case_texts()
    labels += [(doc_id, 1) for doc_id in range(5000, 5040)]
    labels += [
        labels[0],
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (8, 0),
        (9, 0),
        (77_777, 1),
    ]
    return fit_toxicity(
        create_dataframe(spark, TEXTS_SCHEMA, texts),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )


def test_vocabulary_contains_only_discriminative_words_and_stems(model):
    expected_terms = [*TOXIC_WORDS, "grump*", "snarg*", "blört*"]
    assert sorted(model.vocabulary.terms.to_pylist()) == sorted(
        map(str.encode, expected_terms)
    )


def test_unseen_word_form_is_matched_by_stem(spark, model):
    clean_row = (2, f"{generate_text('clean', 40)} blör")
    docs_df = create_dataframe(
        spark, TEXTS_SCHEMA, [(1, f"{generate_text('rude', 40)} Blörtest"), clean_row]
    )
    assert_same_rows(drop_toxic(docs_df, model), [clean_row])


def test_scores_full_text_of_unseen_documents_with_evidence(spark, model):
    toxic_rows = [
        (20, f"{generate_text('new', 30_000)} «{TOXIC_WORDS[1].upper()}»!"),
        (None, TOXIC_WORDS[2]),
    ]
    docs_df = create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts() + toxic_rows)
    assert_same_rows(drop_toxic(docs_df, model), make_edge_case_texts())

    texts = dict(make_labelled_texts()[0])
    scored = {row.doc_id: row for row in score_toxicity(docs_df, model).collect()}
    assert scored[4].evidence == [] and scored[4].score == scored[5].score < 0.1
    assert scored[20].score > 0.9 and len(scored[20].evidence) == 15
    assert all(
        neighbor.toxic and TOXIC_WORDS[1] in texts[neighbor.doc_id]
        for neighbor in scored[20].evidence
    )
    sort_keys = [
        (-neighbor.similarity, neighbor.doc_id) for neighbor in scored[20].evidence
    ]
    assert sort_keys == sorted(sort_keys)


def test_training_sample_respects_size_limits(spark):
    texts, labels = make_labelled_texts()
    tables = create_dataframe(spark, TEXTS_SCHEMA, texts), create_dataframe(
        spark, LABELS_SCHEMA, labels
    )
    bounded_model = fit_toxicity(
        *tables, max_examples=150, max_terms=2, max_postings=60
    )
    assert (
        len(bounded_model.vocabulary.terms) == 2
        and bounded_model.examples.toxic.sum() < 30
    )
    assert len(bounded_model.examples.ids) + len(
        bounded_model.examples.index._weights
    ) in (59, 60)


def test_empty_training_set_yields_low_toxicity_score(spark):
    untrained_model = fit_toxicity(
        create_dataframe(spark, TEXTS_SCHEMA, []),
        create_dataframe(spark, LABELS_SCHEMA, []),
    )
    scored_df = score_toxicity(
        create_dataframe(spark, TEXTS_SCHEMA, [(1, TOXIC_WORDS[0])]), untrained_model
    )
    assert scored_df.first().score == pytest.approx(0.12, abs=0.01)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    """Only held-out documents are labelled, so no document should be classified as toxic."""
    texts, labels = make_labelled_texts()
    folder = write_corpus(
        tmp_path, texts, [row for row in labels if is_held_out(row[0])]
    )
    predictions_df = queries.toxicity_scores(spark, folder).drop("score")
    assert_same_rows(
        predictions_df, [(doc_id, is_held_out(doc_id), 0, "[]") for doc_id, _ in texts]
    )


def test_toxicity_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, folder).filter("held_out").collect()
    labelled = [
        (labels[r.doc_id], r.predicted, r.score) for r in scored if r.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(labelled).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.85
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
