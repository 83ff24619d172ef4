"""Compilation of regular expressions into a single minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _compiler, _parser

import numpy as np

MAX_STATES = 100_000

# Separator symbol between texts. No pattern matches it.
BOUNDARY = 0

_LANE_LENGTH = 500


@dataclass(frozen=True)
class Automaton:
    """A DFA with transition table `moves[state, symbols[byte]]` and accept flags `accepts[state, pattern]`.

    The start state is 0. `symbols` maps bytes to equivalence classes, grouping those that no pattern
    distinguishes. `alive` is false for dead states, from which no match is reachable.
    """

    symbols: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input symbol.

        The input is split into lanes that run in lockstep, each speculatively starting from state 0. Each lane
        is then replayed from its actual start state until the two runs converge, usually within a few steps.
        """
        steps = (
            np.pad(symbols, (0, -len(symbols) % _LANE_LENGTH))
            .reshape(-1, _LANE_LENGTH)
            .T
        )
        lane_states = np.zeros((_LANE_LENGTH + 1, steps.shape[1]), np.int32)
        for step, step_symbols in enumerate(steps):
            lane_states[step + 1] = self.moves.take(
                lane_states[step] * self.moves.shape[1] + step_symbols
            )
        states = lane_states[1:].T.ravel()[: len(symbols)]

        transitions = memoryview(self.moves)
        inputs = memoryview(symbols)
        state_view = memoryview(states)
        for i in range(_LANE_LENGTH, len(state_view), _LANE_LENGTH):
            while (
                i < len(state_view)
                and (state := transitions[state_view[i - 1], inputs[i]])
                != state_view[i]
            ):
                state_view[i] = state
                i += 1
        return states

    def match_ends(self, data: np.ndarray, start: int) -> list[int]:
        """Return the end offsets of the first pattern's matches beginning at `start`, longest first."""
        state, ends = 0, []
        for offset in range(start, len(data) + 1):
            if self.accepts[state, 0]:
                ends.append(offset)
            if offset == len(data) or not self.alive[state]:
                break
            state = self.moves[state, self.symbols[data[offset]]]
        return ends[::-1]


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _PositionNFA:
    """A position (Glushkov) NFA with one state per pattern character, plus start state 0.

    Sets of positions are stored as integer bitmasks.
    """

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.matches = [[False] * 256]
        self.follow = [0]

    def _add(self, matches: list[bool]) -> int:
        self.matches.append(matches)
        self.follow.append(0)
        return len(self.follow) - 1

    def _link(self, sources: int, targets: int) -> None:
        for source in _iter_set_bits(sources):
            self.follow[source] |= targets

    def _repeat(
        self,
        ends: int,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        flags: int,
    ) -> int:
        if max_count == _parser.MAXREPEAT:
            ends = self._repeat(ends, min_count - 1, min_count - 1, body, flags)
            entry = self._add([False] * 256)
            body_ends = self.append(1 << entry, body, flags)
            self._link(ends | body_ends, self.follow[entry])
            return (
                body_ends | ends
                if min_count == 0 or body_ends >> entry & 1
                else body_ends
            )
        for count in range(max_count):
            ends = self.append(ends, body, flags) | (ends if count >= min_count else 0)
        return ends

    def append(self, ends: int, pattern: _parser.SubPattern, flags: int) -> int:
        """Append a parsed `pattern` after the positions in `ends` and return the new end positions."""
        for opcode, args in reversed(pattern.data) if self.backwards else pattern.data:
            if opcode is _parser.SUBPATTERN:
                _, flags_on, flags_off, body = args
                ends = self.append(ends, body, (flags | flags_on) & ~flags_off)
            elif opcode is _parser.BRANCH:
                ends = reduce(
                    or_, [self.append(ends, branch, flags) for branch in args[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                ends = self._repeat(ends, *args, flags)
            elif opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, args)]), flags
                )
                position = 1 << self._add(
                    [bool(byte_regex.match(bytes([byte]))) for byte in range(256)]
                )
                self._link(ends, position)
                ends = position
            else:
                raise ValueError(
                    f"A pattern uses {opcode}; only characters, groups, choices and greedy repeats work."
                )
        return ends


def _factorize_rows(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows as integer codes, one per distinct row, in order of first appearance."""
    codes = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


def _determinize(
    follow: list[int], symbol_masks: list[int], always: int
) -> tuple[list[int], np.ndarray]:
    """Run the subset construction and return the reachable position sets and their transition table."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (follow[position] for position in _iter_set_bits(subset)), 0
        )
        for symbol_mask in symbol_masks:
            target = reachable & symbol_mask | always
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES:,} states. Use fewer counted repeats."
            )
    return subsets, np.reshape(transitions, (len(subsets), -1))


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    blocks = _factorize_rows(accepts)
    while (
        refined := _factorize_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    return blocks[transitions[representatives]], accepts[representatives]


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile `patterns` into a single DFA. Patterns use Python regex syntax and match UTF-8 bytes.

    If `backwards` is set, the DFA reads each match from its last byte to its first. If `anywhere` is set,
    matches are not anchored to the start of the input.
    """
    nfa = _PositionNFA(backwards)
    parsed = [_parser.parse(pattern.encode(), re.ASCII) for pattern in patterns]
    finals = [nfa.append(1, pattern, pattern.state.flags) for pattern in parsed]

    # Row 0 is the boundary symbol; the remaining rows are the 256 byte values.
    match_matrix = np.pad(np.array(nfa.matches).T, ((1, 0), (0, 0)))
    symbols = _factorize_rows(match_matrix)
    representatives = match_matrix[np.unique(symbols, return_index=True)[1]]
    symbol_masks = [
        sum(1 << position for position in np.flatnonzero(row).tolist())
        for row in representatives
    ]

    subsets, moves = _determinize(nfa.follow, symbol_masks, always=int(anywhere))
    moves, accepts = _minimize_dfa(
        moves,
        np.array([[bool(subset & final) for final in finals] for subset in subsets]),
    )
    alive = accepts.any(axis=1) | (moves != np.arange(len(moves))[:, None]).any(axis=1)
    return Automaton(symbols[1:].astype(np.uint16), moves, accepts, alive)
