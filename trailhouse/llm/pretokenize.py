"""Pre-tokenisation for byte-level BPE without a regular expression engine.

Text is split into pre-tokens that match the GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is classified using a lookup table and two code points of lookahead. This reduces the pattern
to a small finite-state automaton with one transition function per symbol. Function composition is associative,
so a prefix scan computes the state at every position in O(log n) vectorised steps (Ladner and Fischer,
"Parallel Prefix Computation", 1980).
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailhouse.llm.arrays import binary_array

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_NUM_CODE_POINTS = 0x110000


class Symbol(IntEnum):
    """Automaton input symbol: the character class of a code point after lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_SPACE = 4  # U+0020 followed by non-whitespace
    LAST_BLANK = 5  # Any other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6  # Starts a one-letter contraction
    LONG_APOSTROPHE = 7  # Starts a two-letter contraction


class State(IntEnum):
    """Automaton state: which characters can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    ANY_RUN = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def slice_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pre-token boundaries in concatenated, valid UTF-8 texts."""
    if not len(data):
        return np.zeros(1, np.int64)
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    # Reset the automaton at text boundaries: the first symbol always transitions from the initial state.
    inputs = _classify_code_points(code_points, is_text_start) + is_text_start[
        :-2
    ] * np.uint8(len(Symbol))
    function_ids, composition_table, end_states, is_token_start = _build_automaton()
    states = np.roll(
        end_states[_prefix_scan(function_ids[inputs], composition_table)], 1
    )
    return np.append(
        byte_offsets[is_token_start[inputs * np.uint8(len(State)) + states]], len(data)
    )


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new pre-token."""
    if state == State.TWO_LETTERS:
        return State.ONE_LETTER, False
    if state == State.ONE_LETTER:
        return State.NOTHING, False
    if symbol == Symbol.LAST_SPACE:
        return State.ANY_RUN, True
    if symbol == Symbol.LAST_BLANK:
        return State.NOTHING, True
    run_states = {
        Symbol.LETTER: State.LETTERS,
        Symbol.NUMBER: State.NUMBERS,
        Symbol.BLANK: State.BLANKS,
    }
    run_state = run_states.get(symbol, State.OTHERS)
    if state in (run_state, State.ANY_RUN):
        return run_state, False
    return {
        Symbol.SHORT_APOSTROPHE: State.ONE_LETTER,
        Symbol.LONG_APOSTROPHE: State.TWO_LETTERS,
    }.get(symbol, run_state), True


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    symbols = _build_char_class_table()[code_points]
    is_whitespace = symbols == Symbol.BLANK.value
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    symbols[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), Symbol.LAST_SPACE, Symbol.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = (
            Symbol.SHORT_APOSTROPHE if len(contraction) == 1 else Symbol.LONG_APOSTROPHE
        )
    return symbols


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix scan under function composition, using 2n table lookups."""
    if len(function_ids) == 1:
        return function_ids

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first[: len(second)] * np.intp(len(composition_table)) + second
        )

    prefixes = function_ids.copy()
    prefixes[1::2] = _prefix_scan(
        compose(function_ids[0::2], function_ids[1::2]), composition_table
    )
    prefixes[2::2] = compose(prefixes[1::2], function_ids[2::2])
    return prefixes


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for the closure of the transition functions under composition.

    Returns the function ID for each input, the pairwise composition table, the state each function reaches
    from the initial state, and a flag per (input, state) pair that marks the start of a pre-token.
    """
    transitions = [
        [
            _transition(State.NOTHING if is_text_start else state, symbol)
            for state in State
        ]
        for is_text_start in (False, True)
        for symbol in Symbol
    ]
    input_functions = [tuple(state for state, _ in row) for row in transitions]

    def compose(
        first: tuple[State, ...], second: tuple[State, ...]
    ) -> tuple[State, ...]:
        return tuple(second[state] for state in first)

    functions = set(input_functions)
    while (
        new_functions := {
            compose(first, second) for first in functions for second in input_functions
        }
        - functions
    ):
        functions |= new_functions
    function_ids = {function: index for index, function in enumerate(sorted(functions))}
    return (
        np.array([function_ids[function] for function in input_functions], np.uint16),
        np.array(
            [
                [function_ids[compose(first, second)] for second in function_ids]
                for first in function_ids
            ],
            np.uint16,
        ),
        np.array([function[State.NOTHING] for function in function_ids], np.uint8),
        np.array([is_token_start for row in transitions for _, is_token_start in row]),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table for all code points from Arrow's Unicode data."""
    code_points = np.r_[0:0xD800, 0xE000:_NUM_CODE_POINTS].astype(np.uint32)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(_NUM_CODE_POINTS, Symbol.OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = Symbol.LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = Symbol.NUMBER
    classes[list(WHITE_SPACE)] = Symbol.BLANK
    return classes
