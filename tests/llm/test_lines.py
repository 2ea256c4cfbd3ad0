import random
from collections import Counter
from itertools import pairwise
from math import inf

import pytest

import corpus_pipeline
from marquee.llm import queries
from marquee.llm.repeats.lines import remove_repeated_lines, winnow_lines
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe


def brute_force_dedup_lines(
    rows: list[tuple],
    min_lines: int = 3,
    min_bytes: int = 200,
    min_documents: int | None = None,
) -> list[tuple]:
    """Deduplicate lines in document ID order by hashing every run of lines of any length."""
    seen_hashes = set()
    results = {}
    doc_frequency = Counter()
    for _, text in set(rows):
        doc_frequency.update(
            {line.strip() for line in (text or "").encode().split(b"\n")}
        )
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").encode().split(b"\n")
        nonblank = [index for index, line in enumerate(lines) if line.strip()]
        removed = set()
        for start, first in enumerate(nonblank):
            run_hash, run_bytes = 0, 0
            for count, last in enumerate(nonblank[start:], 1):
                run_hash = hash((run_hash, lines[last].strip()))
                run_bytes = run_bytes + len(lines[last].strip())
                is_frequent = count == 1 and doc_frequency[lines[last].strip()] >= (
                    min_documents or inf
                )
                if run_hash in seen_hashes and (
                    count >= min_lines or run_bytes >= min_bytes or is_frequent
                ):
                    removed.update(range(first, last + 1))
                seen_hashes.add(run_hash)
        removed.update(
            *(range(a, b) for a, b in pairwise(nonblank) if {a, b} <= removed)
        )
        cleaned = b"\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = text and cleaned.decode()
    return [(doc_id, results[doc_id, text]) for doc_id, text in rows]


def test_removes_duplicate_lines_and_reports_removed_ranges(spark):
    paragraph = generate_text(0, 60)
    rows = [
        (1, f"a\nb\nc\nd\n{paragraph}"),
        (2, "x\n a\r\n\nb\nc\nd\n\ny"),
        (3, f"a\nb\nz\n{paragraph}\nend"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    cleaned = remove_repeated_lines(
        create_dataframe(spark, TEXTS_SCHEMA, rows)
    ).collect()
    assert sorted(
        (row.doc_id, row.text, list(map(tuple, row.removed))) for row in cleaned
    ) == [
        (1, rows[0][1], []),
        (2, "x\n\ny", [(1, 6)]),
        (3, "a\nb\nz\nend", [(3, 4)]),
        (4, "p\nq\nr", [(3, 6)]),
    ]


def test_winnowing_covers_every_window_with_a_subset_of_lines():
    text = "\n".join(map(str, range(3000))).encode()
    selected = [line for line, *_ in winnow_lines(text, min_lines=5, min_bytes=200)]
    assert max(b - a for a, b in zip([-1, *selected], [*selected, 3000])) <= 5
    assert len(selected) < 0.4 * 3000


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 200), (5, 30)])
def test_frequent_lines_in_random_order_match_brute_force(
    spark, tight_limits, min_lines, min_bytes
):
    rng = random.Random(0)
    lines = ["a", "a", "b", " b", "c", "d", "", "e" * 14, "f" * 30]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(200)
    ]
    cleaned = remove_repeated_lines(
        create_dataframe(spark, TEXTS_SCHEMA, rows), min_lines, min_bytes
    )
    assert_same_rows(
        cleaned.drop("removed"), brute_force_dedup_lines(rows, min_lines, min_bytes)
    )


@pytest.mark.parametrize("caller", ["query", "stage"])
def test_deduplicates_boilerplate_but_keeps_incidental_duplicates(
    spark, tmp_path, caller
):
    expected = {doc_id: generate_text(doc_id, 10) for doc_id in range(60)}
    expected |= {doc_id: f"{expected[doc_id]}\nYes." for doc_id in (4, 5)}
    texts = {
        doc_id: text if doc_id % 3 else f"{text}\nBack to top"
        for doc_id, text in expected.items()
    }
    texts |= {doc_id: f"Home\nAbout\n{expected[doc_id]}" for doc_id in (1, 2)}
    expected |= {doc_id: texts[doc_id] for doc_id in (0, 1)}
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    if caller == "query":
        cleaned = queries.repeated_lines(spark, write_corpus(tmp_path, rows, []))
    else:
        cleaned = corpus_pipeline.delete_repeated_lines(
            spark, create_dataframe(spark, DOCUMENTS_SCHEMA, rows), ""
        )
    assert_same_rows(cleaned.select("doc_id", "text"), list(expected.items()))


def test_line_frequency_counts_distinct_documents(spark, any_limits):
    rows = [
        (1, "top\na\ntop"),
        (2, " top\r\n}"),
        (None, "top"),
        *[(3, "}\nb\n}\nc\n}")] * 3,
    ]
    cleaned = remove_repeated_lines(
        create_dataframe(spark, TEXTS_SCHEMA, rows), min_lines=2, min_documents=3
    )
    assert_same_rows(
        cleaned.drop("removed"), [(1, "top\na"), (2, "}"), (None, ""), *rows[3:]]
    )


def test_edge_case_rows_match_brute_force(spark):
    cleaned = remove_repeated_lines(
        create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts())
    )
    assert_same_rows(
        cleaned.drop("removed"), brute_force_dedup_lines(make_edge_case_texts())
    )


def test_query_matches_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    expected = brute_force_dedup_lines(rows, min_lines=2, min_documents=5)
    assert_same_rows(
        queries.repeated_lines(spark, corpus).select("doc_id", "text"), expected
    )
