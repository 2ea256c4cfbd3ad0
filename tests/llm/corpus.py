"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq

from tests.support import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = "ka lo mi nu pe ra si to vu wé zü 字".split()
TOXIC_WORDS = ["grumph", "snarg", "blört"]


def generate_text(seed, num_words: int) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return the text after `num_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_texts() -> list[tuple]:
    """Build (ID, text) rows with nulls, blanks, long texts, and duplicate texts, rows and IDs."""
    base_text = "\n".join(generate_text(line, 40) for line in range(6))
    return [
        (1, base_text),
        (2, base_text),
        (3, replace_random_words(base_text, 3, 1)),
        (4, None),
        (5, ""),
        (6, " \t\n\r\n"),
        (7, "one"),
        (8, generate_text("twice", 80)),
        (8, generate_text("twice", 80)),
        (9, generate_text("first use", 60)),
        (9, generate_text("second use", 60)),
        (None, generate_text("no id", 70)),
        (None, base_text),
        (-(2**63), "nul \0 emoji 😀 It's <|endoftext|> done   x"),
        (2**40, "\n".join(generate_text(f"long {line}", 50) for line in range(700))),
        (10, "a" * 70_000),
    ]


def make_labelled_texts() -> tuple[list[tuple], list[tuple]]:
    """Build texts and labels. Every fourth text is toxic and contains one of `TOXIC_WORDS`."""
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000, 1240)]
    return [
        (doc_id, f"{generate_text(doc_id, 40)} {TOXIC_WORDS[doc_id % 3] * toxic}")
        for doc_id, toxic in labels
    ], labels


def is_held_out(doc_id: int) -> bool:
    """Return whether this document is held out from training the built-in toxicity model."""
    return crc32(str(doc_id).encode()) % 5 == 0


def write_corpus(folder: Path, documents: list, labels: list) -> str:
    """Write the documents and labels tables as Parquet and return the folder path."""
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, documents), folder / "documents.parquet"
    )
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
