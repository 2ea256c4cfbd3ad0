"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser. Literals, character classes, groups, alternation,
greedy quantifiers and the `i` flag are supported, all with ASCII semantics. Anchors, lookarounds,
lazy quantifiers and backreferences are rejected.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# Each pattern can multiply the number of DFA states; this caps the table at a few megabytes.
MAX_STATES = 50_000

# Input is split into lanes of this length, which advance in lockstep using vectorized lookups.
LANE_BYTES = 250

# Below this many lanes, sequential processing is faster.
_MIN_LANES = 32

START_STATE = 0


@dataclass(frozen=True)
class Automaton:
    """A DFA with transitions `table[state, columns[byte]]`; bit i of `accepts` marks pattern i."""

    columns: np.ndarray
    table: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray, reset_offsets: np.ndarray) -> np.ndarray:
        """Return the state after each byte, resetting the DFA at each of `reset_offsets`.

        Each lane is first run speculatively from the start state. The actual state is then
        propagated across each lane boundary until the two converge, usually within a byte or two.
        """
        width = self.table.shape[1]
        reset_table = np.broadcast_to(self.table[START_STATE], self.table.shape)
        table = np.hstack([self.table, reset_table]).ravel()
        symbols = np.zeros(len(data) + -len(data) % LANE_BYTES, np.uint16)
        symbols[: len(data)] = self.columns[data]
        symbols[reset_offsets[reset_offsets < len(data)]] += width

        lanes = np.ascontiguousarray(symbols.reshape(-1, LANE_BYTES).T)
        speculative_states = np.empty(lanes.shape, table.dtype)
        state = START_STATE
        for step, column in enumerate(lanes):
            state = speculative_states[step] = table.take(state * (2 * width) + column)
        states = speculative_states.T.ravel()[: len(data)]

        positions = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        while len(positions) >= _MIN_LANES:
            actual = table[states[positions - 1] * (2 * width) + symbols[positions]]
            should_propagate = (actual != states[positions]) & (
                positions + 1 < len(data)
            )
            states[positions] = actual
            positions = positions[should_propagate] + 1
        _propagate_states_sequentially(
            positions, 2 * width, *map(memoryview, (table, symbols, states))
        )
        return states


def _propagate_states_sequentially(
    starts: np.ndarray,
    width: int,
    table: memoryview,
    symbols: memoryview,
    states: memoryview,
) -> None:
    for start in starts.tolist():
        for position in range(start, len(states)):
            actual = table[states[position - 1] * width + symbols[position]]
            if actual == states[position]:
                break
            states[position] = actual


def compile_patterns(patterns: Sequence[str], anywhere: bool) -> Automaton:
    """Build a DFA that accepts at each match end, anchored at the start unless `anywhere` is set."""
    nfa = _PositionNfa()
    final_states = []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode())
        final_states.append(nfa.append(parsed, {START_STATE}, parsed.state.flags))
        if START_STATE in final_states[-1]:
            raise ValueError(f"{pattern!r} matches the empty text")

    # Bytes that no pattern distinguishes form an equivalence class and share a column.
    byte_classes, columns = np.unique(
        np.array(nfa.takes).T, axis=0, return_inverse=True
    )
    states_by_class = [
        frozenset(np.flatnonzero(byte_class).tolist()) for byte_class in byte_classes
    ]
    subsets, table = _subset_construction(
        nfa.follows, states_by_class, {START_STATE} if anywhere else set()
    )
    accepts = [
        sum(1 << i for i, states in enumerate(final_states) if states & subset)
        for subset in subsets
    ]
    return Automaton(
        columns.astype(np.uint16), *_minimize_dfa(table, np.array(accepts))
    )


class _PositionNfa:
    """A position (Glushkov) NFA, with one state per pattern position that consumes a byte."""

    def __init__(self):
        self.takes = [[False] * 256]
        self.follows: dict[int, set[int]] = defaultdict(set)

    def append(self, nodes: Iterable[tuple], ends: set[int], flags: int) -> set[int]:
        """Append a parsed pattern after the states in `ends` and return its end states."""
        for node in nodes:
            match node:
                case (
                    _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY,
                    _,
                ):
                    ends = self._append_byte(node, ends, flags)
                case (_parser.SUBPATTERN, (_, add_flags, del_flags, subpattern)):
                    ends = self.append(
                        subpattern, ends, (flags | add_flags) & ~del_flags
                    )
                case (_parser.BRANCH, (_, branches)):
                    ends = set().union(
                        *(self.append(branch, ends, flags) for branch in branches)
                    )
                case (_parser.MAX_REPEAT, (min_count, max_count, subpattern)):
                    ends = self._append_repeat(
                        subpattern, min_count, max_count, ends, flags
                    )
                case (opcode, _):
                    raise ValueError(f"{opcode} is not supported in a rule")
        return ends

    def _append_byte(self, node: tuple, ends: set[int], flags: int) -> set[int]:
        byte_regex = _compiler.compile(
            _parser.SubPattern(_parser.State(), [node]), flags
        )
        self.takes.append(
            [bool(byte_regex.match(bytes([byte]))) for byte in range(256)]
        )
        return self._connect(ends, {len(self.takes) - 1})

    def _append_repeat(
        self,
        subpattern: Iterable[tuple],
        min_count: int,
        max_count: int,
        ends: set[int],
        flags: int,
    ) -> set[int]:
        if max_count != _parser.MAXREPEAT:
            for count in range(max_count):
                ends = self.append(subpattern, ends, flags) | (
                    ends if count >= min_count else set()
                )
            return ends
        for _ in range(min_count - 1):
            ends = self.append(subpattern, ends, flags)
        first_new_state = len(self.takes)
        loop_ends = self.append(subpattern, ends, flags)
        loop_starts = {
            state
            for end in ends
            for state in self.follows[end]
            if state >= first_new_state
        }
        self._connect(loop_ends, loop_starts)
        return loop_ends if min_count else loop_ends | ends

    def _connect(self, ends: set[int], starts: set[int]) -> set[int]:
        for end in ends:
            self.follows[end] |= starts
        return starts


def _subset_construction(
    follow_sets: dict[int, set[int]],
    states_by_class: list[frozenset[int]],
    always_active: set[int],
) -> tuple[list[frozenset[int]], np.ndarray]:
    """Convert the NFA to a DFA, returning the reachable state subsets and the transition table."""
    subsets, table = [frozenset({START_STATE})], []
    state_ids = {subsets[START_STATE]: START_STATE}
    for subset in subsets:
        reachable = frozenset().union(*(follow_sets[state] for state in subset))
        targets = [
            reachable & class_states | always_active for class_states in states_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the rules need over {MAX_STATES} states; scan for fewer at once"
            )
        table.append([state_ids[target] for target in targets])
    return subsets, np.array(table, np.int32)


def _minimize_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement.

    `START_STATE` stays first and is never merged, so it always means that no match is in progress.
    """
    partition = _dictionary_encode([None, *accepts[1:].tolist()])
    while True:
        refined = _dictionary_encode(
            map(bytes, np.column_stack([partition, partition[table]]))
        )
        if np.array_equal(refined, partition):
            representatives = np.unique(partition, return_index=True)[1]
            return partition[table[representatives]], accepts[representatives]
        partition = refined


def _dictionary_encode(values: Iterable) -> np.ndarray:
    codes = {}
    return np.array([codes.setdefault(value, len(codes)) for value in values], np.int32)
