"""Tests for secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.secrets.automata import compile_patterns
from marquee.llm.secrets.rules import DEFAULT_RULES, FORMAT_RULES, SecretRule
from marquee.llm.secrets.scanning import SecretScanner, find_secrets
from tests.llm.corpus import TEXTS_SCHEMA, make_edge_case_texts, read_rows
from tests.support import assert_same_rows, create_dataframe

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Each spec is (kind, pattern, capture group, minimum length of that group).
BASE_RULE_SPECS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ALL_RULE_SPECS = BASE_RULE_SPECS + [
    (rule.kind, rule.pattern, 0, rule.min_bytes) for rule in FORMAT_RULES
]

FRAGMENTS = [
    *"=: \"'\n@éſ😀",
    "token",
    "SECRET",
    "api_Key",
    "passwd",
    "AKIA",
    "0123abcd",
]
FRAGMENTS += [
    "XYZ7654",
    "token=",
    "ghp_",
    "xoxb-",
    "Bearer ",
    "://",
    " " * 243,
    "f" * 260,
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


def by_backtracking(text: str | None, rule_specs=ALL_RULE_SPECS) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rule_specs
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    results = scanner.scan(pa.array(texts)).to_pylist()
    return [[tuple(match.values()) for match in matches] for matches in results]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_single_pass_scan_matches_individual_regexes(scanner, texts):
    assert scan_texts(scanner, texts) == list(map(by_backtracking, texts))


def test_matches_can_span_multiple_scan_lanes(scanner):
    texts = [f"{'é' * n} token={'Z' * 7 * n} AKIA{'7' * n}" for n in range(150)]
    texts.append(f"secret: {'Z' * 1_000_000}!")
    assert scan_texts(scanner, texts) == list(map(by_backtracking, texts))


def test_returns_expected_spans_for_known_examples(scanner):
    examples = {
        'é Token = "0123456789abcdef"': [("assign", 2, 27), ("hex", 11, 27)],
        "password=tooshort AKIAMADEUP0000000": [],
        "AKIAMADEUP00000000": [("access", 0, 18)],
        'token=secret="used.up.by.the.short.one"': [],
        "-----BEGIN MADEUP PRIVATE KEY-----": [("private_key", 0, 34)],
        "db://nobody:madeup@example.com": [("url_password", 2, 19)],
        f"ghp_{'X' * 36}": [("github_token", 0, 40)],
    }
    assert scan_texts(scanner, list(examples)) == list(examples.values())


@pytest.mark.parametrize(
    "pattern", ["a*b", "(ab|c){2,3}a?", "(a+b*)+c", r"[^a]\w{2}", "(?i:A)b."]
)
def test_custom_patterns_match_regex_reference(pattern):
    texts = [
        "".join("abc "[n >> 2 * position & 3] for position in range(6))
        for n in range(4**6)
    ]
    expected = [by_backtracking(text, [("x", pattern, 0, 1)]) for text in texts]
    assert scan_texts(SecretScanner([SecretRule("x", pattern)]), texts) == expected


def test_dfa_is_minimal():
    """Expect five states: the start state, one per character consumed, and the dead state."""
    assert len(compile_patterns(["cat|bat|rat|mat"], anywhere=False).table) == 5


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("x", pattern)])


def test_edge_case_rows_match_regex_reference(spark):
    actual = find_secrets(
        create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts())
    ).collect()
    expected = [
        (doc_id, by_backtracking(text)) for doc_id, text in make_edge_case_texts()
    ]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.secrets))) for row in actual], expected
    )


def test_query_matches_regex_reference(spark, corpus):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        base_spans = by_backtracking(text, BASE_RULE_SPECS)
        counts = [
            sum(span[0] == kind for span in base_spans) for kind, *_ in BASE_RULE_SPECS
        ]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(by_backtracking(text))))
    assert_same_rows(queries.secret_spans(spark, corpus), expected)
