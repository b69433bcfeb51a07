r"""Byte-level pre-tokenization implemented as a finite-state transducer.

Words are split according to the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The transducer consumes one character at a time and emits split points, but is not run
sequentially. Every chunk of text has a state map from each entry state to its exit state. These
maps compose, so a prefix scan finds the state at every position in a few vectorized operations
(Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from quayside.operators.tasks import register_pickle_by_value

# Text terminator. This byte never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"

# Input character classes. STMD, RV, E and L are the letters used in contractions, TAIL is a
# UTF-8 continuation byte, and BLANK is any whitespace other than a space.
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT SIGN QUOTE SPACE BLANK END TAIL", start=0
)
# States track the type of the current word. WANTS_E follows 'r or 'v, and WANTS_L follows 'l.
State = IntEnum(
    "State", "START LETTERS DIGITS SIGNS QUOTE WANTS_E WANTS_L SPACE BLANK", start=0
)

_CUT_HERE, _CUT_ONE_BACK = 1, 2
_UNSEEN = 255
_LITERAL_CHAR_KINDS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.SPACE,
}
_START_STATE_BY_KIND = {
    Kind.DIGIT: State.DIGITS,
    Kind.SIGN: State.SIGNS,
    Kind.QUOTE: State.QUOTE,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.END: State.START,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Kind.STMD): State.START,
    (State.QUOTE, Kind.RV): State.WANTS_E,
    (State.QUOTE, Kind.L): State.WANTS_L,
    (State.WANTS_E, Kind.E): State.START,
    (State.WANTS_L, Kind.L): State.START,
}


def transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and the bitmask of split points emitted for one input character."""
    if kind == Kind.TAIL:
        return state, 0
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state in (State.WANTS_E, State.WANTS_L):
        next_state, split_flags = transition(State.LETTERS, kind)
        return next_state, split_flags | _CUT_ONE_BACK

    start_state = _START_STATE_BY_KIND.get(kind, State.LETTERS)
    continuation_state = State.SIGNS if start_state == State.QUOTE else start_state
    if state in (State.SPACE, State.BLANK) and kind != Kind.END:
        if kind in (Kind.SPACE, Kind.BLANK):
            return start_state, 0
        if state == State.SPACE:
            return continuation_state, _CUT_ONE_BACK
        return start_state, _CUT_ONE_BACK | _CUT_HERE
    run_state = State.SIGNS if state == State.QUOTE else state
    return (
        (run_state, 0)
        if run_state == continuation_state != State.START
        else (start_state, _CUT_HERE)
    )


class SplitTransducer:
    """Word splitter backed by lookup tables of all reachable state maps and their compositions."""

    def __init__(self) -> None:
        transitions = np.array(
            [[transition(state, kind) for state in State] for kind in Kind], np.uint8
        )
        char_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        maps = list(char_maps)
        for known_map in maps:
            maps += sorted(
                {_compose(known_map, char_map) for char_map in char_maps}.difference(
                    maps
                )
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._cuts = transitions[:, :, 1].copy()
        self._maps = np.array(maps, np.uint8)
        self._composed = np.array(
            [[map_ids[_compose(a, b)] for b in maps] for a in maps], np.uint8
        )

        self._probe = ByteLevel(add_prefix_space=False)
        self._character_kinds = np.full(0x110000, _UNSEEN, np.uint8)
        ascii_kinds = [self._kind_of(chr(byte)) for byte in range(0x80)]
        self._byte_kinds = bytes([*ascii_kinds, *[Kind.TAIL] * 0x7F, Kind.END])

    def word_starts(self, data: bytes) -> np.ndarray:
        """Return word offsets in texts terminated by ``END_OF_TEXT``, which counts as a word."""
        kinds = self._kinds(data)
        split_flags = _table_lookup(self._cuts, kinds, self.entry_states(kinds))
        is_start = (split_flags & _CUT_HERE).view(bool)
        prev_offsets = np.flatnonzero(split_flags >= _CUT_ONE_BACK) - 1
        while (is_continuation := kinds[prev_offsets] == Kind.TAIL.value).any():
            prev_offsets -= is_continuation
        is_start[prev_offsets] = True
        return np.flatnonzero(is_start)

    def entry_states(self, chunks: np.ndarray) -> np.ndarray:
        """Return the entry state of each consecutive chunk, given the chunks' state map ids.

        Adjacent chunks are composed pairwise until one remains (up-sweep), then the states are
        propagated back (down-sweep). The map id of a single character is its ``Kind`` value.
        """
        states = np.full(len(chunks), State.START.value, np.uint8)
        if len(chunks) > 1:
            left, right = chunks[0::2], chunks[1::2]
            merged, paired = left.copy(), slice(len(right))
            merged[paired] = _table_lookup(self._composed, left[paired], right)
            states[0::2] = left_states = self.entry_states(merged)
            states[1::2] = _table_lookup(self._maps, left[paired], left_states[paired])
        return states

    def _kinds(self, data: bytes) -> np.ndarray:
        kinds = np.frombuffer(data.translate(self._byte_kinds), np.uint8).copy()
        non_ascii_offsets = np.flatnonzero(kinds == Kind.TAIL.value)
        non_ascii_bytes = np.frombuffer(data, np.uint8)[non_ascii_offsets]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._character_kinds[code_points] == _UNSEEN]
        ):
            self._character_kinds[code_point] = self._kind_of(chr(code_point))
        kinds[non_ascii_offsets[non_ascii_bytes >= 0xC0]] = self._character_kinds[
            code_points
        ]
        return kinds

    def _kind_of(self, character: str) -> Kind:
        """Classify a character via ``tokenizers``, whose Unicode version may not match Python's."""
        for characters, kind in _LITERAL_CHAR_KINDS.items():
            if character in characters:
                return kind
        for prefix, kind in (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.SIGN)):
            if len(self._probe.pre_tokenize_str(prefix + character)) == 1:
                return kind
        return Kind.BLANK


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


register_pickle_by_value(__name__)
