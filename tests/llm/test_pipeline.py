from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marquee.llm.queries import documents
from marquee.llm.repeats.substrings import remove_repeated_substrings
from marquee.llm.secrets.scanning import find_secrets
from marquee.llm.simhash import near_duplicate_groups
from marquee.llm.tokens.counting import PieceAutomaton, count_tokens
from marquee.sources.files import Folder
from marquee.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    TEXTS_SCHEMA,
    make_labelled_texts,
    make_edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id digest doc bytes result cut spans copy first rank block position fingerprint".split()


def with_conflicting_columns(docs, *extra_columns: str):
    return docs.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def to_document_rows(texts: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, "xx", doc_id and f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts
    ]


def test_pipeline_removes_toxic_and_duplicate_content(spark, tmp_path):
    texts, labels = make_labelled_texts()
    passage = generate_text("passage", 60)
    unique = generate_text("own", 50)
    duplicate = generate_text("twin", 80)
    injected = {
        1: f"{generate_text('rude', 50)} {TOXIC_WORDS[0]}",
        2: f"{generate_text('first', 50)}\n{passage}",
        3: f"{passage}\n{unique}",
        4: duplicate,
        5: duplicate,
        6: duplicate.replace(" ", "  "),
    }
    folder = write_corpus(
        tmp_path, to_document_rows([*texts, *injected.items()]), labels
    )
    scratch_dir = Folder(spark, f"{spark.conf.get('spark.checkpoint.dir')}/marquee")
    count_before = len(scratch_dir.names())

    result = corpus_pipeline.run(spark, folder)

    expected_texts = {
        doc_id: text for (doc_id, text), (_, toxic) in zip(texts, labels) if not toxic
    }
    expected_texts |= {2: injected[2], 3: unique, 4: duplicate}
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(result.select("doc_id", "decoded_sha256"), expected)
    assert len(scratch_dir.names()) == count_before + 1


def test_tokenized_output_preserves_mix_order(spark, tmp_path):
    texts = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1, 201)]
    folder = write_corpus(tmp_path, to_document_rows(texts), [])
    mixed = corpus_pipeline.mix_to_weights(
        spark, documents(spark, folder), folder
    ).collect()
    tokens = corpus_pipeline.run(spark, folder).select("position", "doc_id")
    assert_same_rows(tokens, list(enumerate(row.doc_id for row in mixed)))


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    folder = write_corpus(tmp_path, *make_labelled_texts())
    docs = with_conflicting_columns(
        create_dataframe(
            spark, DOCUMENTS_SCHEMA, to_document_rows(make_edge_case_texts())
        ),
        "removed",
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    row_counts = []
    for _, stage in filters:
        filtered = materialize(stage(spark, docs, folder))
        rows = filtered.collect()
        assert filtered.dtypes == docs.dtypes
        assert {row[5:] for row in rows} == {(*CONFLICTING_COLUMNS, "removed")}
        assert all(row.n_chars == len(row.text or "") for row in rows)
        row_counts.append(len(rows))
    assert row_counts == [16, 14, 10, 15]
    assert len(encode(spark, docs, folder).collect()) == 16


def test_filtering_on_udf_output_evaluates_udf_once(spark):
    filtered = corpus_pipeline.delete_repeated_lines(
        spark, create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, "a")]), ""
    )
    assert (
        filtered._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
    assert near_duplicate_groups(create_dataframe(spark, TEXTS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (remove_repeated_substrings, "kept"),
        (find_secrets, "secrets"),
        (partial(count_tokens, vocabulary=PieceAutomaton(["a"], ["a"])), "n_tokens"),
    ],
)
def test_standalone_operators_preserve_columns_and_handle_empty_input(
    spark, operator, result
):
    [row] = operator(
        with_conflicting_columns(
            create_dataframe(spark, TEXTS_SCHEMA, [(1, "a" * 300)]), result
        )
    ).collect()
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS and row[
        result
    ] != result
    assert operator(create_dataframe(spark, TEXTS_SCHEMA, [])).collect() == []
