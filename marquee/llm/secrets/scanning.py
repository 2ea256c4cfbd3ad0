"""Scan texts against all secret rules in a single pass over their bytes.

The combined DFA finds the end positions of matches for all rules. A match cannot cross a position
where that DFA was in its start state, so only the few bytes since that position are rescanned with
the rule's own DFA to find start positions and resolve overlaps.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.functions.arrays import to_list_array
from marquee.llm.batches import flatten_bytes, map_texts
from marquee.llm.characters import is_continuation
from marquee.llm.secrets.automata import START_STATE, compile_patterns
from marquee.llm.secrets.rules import DEFAULT_RULES, SecretRule

# The rules that a state accepts are stored as a bitmask in a single int64.
MAX_RULES = 63


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each match in the full `text`.

    Positions are zero-based code point offsets, with `end` exclusive. Matches are sorted by start,
    then by rule order; matches of different rules may overlap. Null and empty texts produce an
    empty list. Rows are scanned independently, so ids and duplicates have no effect and there is no
    shuffle. Other columns pass through, but an existing `secrets` is replaced. Empty input returns
    no rows.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", map_texts(SecretScanner(rules).scan, "text", return_type)
    )


class SecretScanner:
    """A scanner for a compiled set of secret rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        if not 1 <= len(rules) <= MAX_RULES:
            raise ValueError(f"a scan takes from 1 to {MAX_RULES} rules")
        self._kinds = pa.array([rule.kind for rule in rules])
        self._joint = compile_patterns([rule.pattern for rule in rules], anywhere=True)
        self._matchers = [_Matcher(rule) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        data, offsets = flatten_bytes(texts)
        byte_matches = sorted(
            (range_start + start, rule_id, range_start + end)
            for rule_id, range_start, range_stop in self._suspect_stretches(
                data, offsets
            )
            for start, end in self._matchers[rule_id].matches(
                data[range_start:range_stop]
            )
        )
        starts, rule_ids, ends = np.array(byte_matches, np.int64).reshape(-1, 3).T
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        continuations = np.flatnonzero(is_continuation(data))
        text_starts, starts, ends = (
            positions - np.searchsorted(continuations, positions)
            for positions in (offsets[text_indices], starts, ends)
        )
        fields = [self._kinds.take(rule_ids), starts - text_starts, ends - text_starts]
        matches = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return to_list_array(matches, np.bincount(text_indices, minlength=len(texts)))

    def _suspect_stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(rule_id, start, stop)` for disjoint ranges covering all matches of each rule."""
        states = self._joint.states_after(data, offsets)
        hits = np.flatnonzero((self._joint.accepts != 0)[states])
        is_boundary = np.r_[True, states == START_STATE]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        range_starts = boundaries[np.searchsorted(boundaries, hits, "right") - 1]
        accept_masks = self._joint.accepts[states[hits]]
        for rule_id in range(len(self._matchers)):
            matches_rule = (accept_masks >> rule_id & 1) == 1
            last_hits = dict(
                zip(range_starts[matches_rule].tolist(), hits[matches_rule].tolist())
            )
            yield from (
                (rule_id, start, last_hit + 1) for start, last_hit in last_hits.items()
            )


class _Matcher:
    """A single-rule matcher that runs an anchored DFA from each candidate start position."""

    _MATCHED, _CONFIRMED = 1, 2

    def __init__(self, rule: SecretRule):
        automaton = compile_patterns(
            [rule.pattern, rule.confirm or rule.pattern], anywhere=False
        )
        is_sink = (automaton.table == np.arange(len(automaton.table))[:, None]).all(
            axis=1
        )
        self._is_dead = (is_sink & (automaton.accepts == 0)).tolist()
        self._table = automaton.table.tolist()
        self._accepts = automaton.accepts.tolist()
        self._columns = automaton.columns
        self._min_bytes = rule.min_bytes

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the leftmost-longest matches that satisfy the rule's `min_bytes` and `confirm`.

        An attempt stops early if it reaches the same state at the same position as the previous
        attempt, since that path produced no match.
        """
        symbols, start = self._columns[data].tolist(), 0
        visited_states = [None] * len(symbols)
        while start < len(symbols):
            state, end, accept_mask = START_STATE, start, 0
            for position in range(start, len(symbols)):
                state = self._table[state][symbols[position]]
                if self._is_dead[state] or visited_states[position] == state:
                    break
                visited_states[position] = state
                if self._accepts[state] & self._MATCHED:
                    end = position + 1
                    accept_mask = self._accepts[state]
            if accept_mask & self._CONFIRMED and end - start >= self._min_bytes:
                yield start, end
            start = max(end, start + 1)
