"""A deterministic transducer that applies byte-pair encoding (BPE) merges and counts tokens.

A token sequence is the BPE encoding of its bytes if and only if no merge would have crossed the
boundary between two adjacent tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Of the tokens that end at a given byte, exactly one is therefore compatible with the
encoding of the preceding bytes. Each state lists the partially matched tokens. Each transition
consumes a byte and outputs that last token and the change in token count, which is negative when
the byte allows earlier tokens to merge.
"""

from __future__ import annotations

import math
from array import array

import numpy as np

from quayside.llm.batches import lengths_to_offsets
from quayside.operators.tasks import register_pickle_by_value

_NO_TOKEN = -1
_ROOT_NODE = 0
_START_STATE = 0
_TOKEN_BITS = 24

# A transition is packed into one integer: next state, last token (24 bits), count delta (16 bits).
_STATE_SHIFT = 40
_TOKEN_SHIFT = 16
_TOKEN_MASK = 0xFFFFFF
_COUNT_MASK = 0xFFFF
# Linear-probing hash table of transitions: prime slot count, hash multiplier, empty-slot marker.
_SLOTS, _SPREAD, _FREE = 2_097_143, 1_296_109, -1
_MAX_TRANSITIONS = 650_000
_SHORT_WORD_BYTES = 32
_WORDS_PER_BATCH = 16_384


class MergeTransducer:
    """A BPE transducer that compiles transitions lazily, since real text uses few of them.

    The cache is reset once it exceeds ``max_transitions``, which bounds memory without affecting
    results. Token IDs follow merge order, starting with the 256 single bytes, and ``merges`` has
    one (left, right) row for each subsequent token. Words are passed as concatenated bytes and
    their boundary offsets.
    """

    def __init__(
        self, merges: np.ndarray, max_transitions: int = _MAX_TRANSITIONS
    ) -> None:
        self._lefts, self._rights = (array("i", [_NO_TOKEN] * 256) for _ in range(2))
        self._merged: dict[int, int] = {}
        vocab = [bytes([byte]) for byte in range(256)]
        for left, right in map(np.ndarray.tolist, merges):
            self._merged[left << _TOKEN_BITS | right] = len(vocab)
            self._lefts.append(left)
            self._rights.append(right)
            vocab.append(vocab[left] + vocab[right])
        self._lengths = np.array([len(token_bytes) for token_bytes in vocab])
        self._max_transitions = min(max_transitions, _MAX_TRANSITIONS)
        self._transitions = array("q", [0]) * _SLOTS
        self._build_trie(vocab)
        self._forget_states()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each word by summing the count deltas along its path."""
        return _sum_counts(self._paths(data, offsets), offsets)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token IDs, found by backtracking each word's path, and the count per word."""
        paths = self._paths(data, offsets)
        counts = _sum_counts(paths, offsets)
        tokens = np.empty(counts.sum(), np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        output_ends = lengths_to_offsets(counts)[1:]
        while len(ends):
            tokens[output_ends - 1] = last_tokens = (
                paths[ends - 1] >> _TOKEN_SHIFT & _TOKEN_MASK
            )
            ends = ends - self._lengths[last_tokens]
            active = ends > starts
            starts = starts[active]
            ends = ends[active]
            output_ends = output_ends[active] - 1
        return tokens, counts

    def _paths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the transition taken at each byte. Short words run in vectorized batches."""
        paths = np.empty(len(data), np.int64)
        is_short = np.diff(offsets) <= _SHORT_WORD_BYTES
        short_words = np.flatnonzero(is_short)
        for batch in np.array_split(
            short_words, len(short_words) // _WORDS_PER_BATCH + 1
        ):
            positions = offsets[batch]
            ends = offsets[batch + 1]
            states = np.full(len(batch), self._make_room(_START_STATE))
            while len(positions):
                paths[positions] = transitions = self._steps(
                    states << 8 | data[positions]
                )
                active = positions + 1 < ends
                positions = positions[active] + 1
                ends = ends[active]
                states = transitions[active] >> _STATE_SHIFT
        for word in np.flatnonzero(~is_short):
            start, state = int(offsets[word]), _START_STATE
            for position, byte in enumerate(
                data[start : offsets[word + 1]].tobytes(), start
            ):
                paths[position] = transition = self._step(
                    self._make_room(state) << 8 | byte
                )
                state = transition >> _STATE_SHIFT
        return paths

    def _steps(self, edges: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions. Most are found on the first probe."""
        slots = edges * _SPREAD % _SLOTS
        transitions = np.asarray(self._transitions)[slots]
        misses = np.flatnonzero(np.asarray(self._edges)[slots] != edges)
        if len(misses):
            unique_edges, inverse = np.unique(edges[misses], return_inverse=True)
            transitions[misses] = np.array(
                [self._step(edge) for edge in unique_edges.tolist()]
            )[inverse]
        return transitions

    def _step(self, edge: int) -> int:
        """Look up or compile the transition for ``edge``, which is packed as ``state << 8 | byte``.

        Each partial match is stored as three integers: its trie node, the previous token, and the
        token count at its start relative to the current count.
        """
        slot = edge * _SPREAD % _SLOTS
        while (stored_edge := self._edges[slot]) != _FREE:
            if stored_edge == edge:
                return self._transitions[slot]
            slot = (slot + 1) % _SLOTS
        state_data = array("i", self._states[edge >> 8])
        byte = edge & 0xFF
        active = []
        for node, prev_token, count in zip(
            state_data[0::3], state_data[1::3], state_data[2::3]
        ):
            child = self._children.get(node << 8 | byte)
            if child is None:
                continue
            if self._has_children[child]:
                active.append((child, prev_token, count))
            token = self._token_at[child]
            if token != _NO_TOKEN and self._stay_apart(prev_token, token):
                last_token, delta = token, count + 1
        partials = [
            n
            for node, prev_token, count in active
            for n in (node, prev_token, count - delta)
        ]
        next_state = self._number_of(
            array("i", [*partials, _ROOT_NODE, last_token, 0]).tobytes()
        )
        transition = (
            next_state << _STATE_SHIFT
            | last_token << _TOKEN_SHIFT
            | delta & _COUNT_MASK
        )
        self._edges[slot], self._transitions[slot] = edge, transition
        self._compiled += 1
        return transition

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check that no merge ranked before ``until`` crosses the boundary of two adjacent tokens.

        Merges are undone in reverse order, which visits every pair that was ever adjacent at the
        boundary. When two matches of the same rule overlap, the leftmost takes precedence.
        """
        while self._merged.get(left << _TOKEN_BITS | right, math.inf) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self._rights[left]
            else:
                until, right = right + 1, self._lefts[right]
        return False

    def _build_trie(self, vocab: list[bytes]) -> None:
        """Build a trie of the reachable tokens: those whose bytes encode to the token itself."""
        self._children: dict[int, int] = {}
        max_nodes = int(self._lengths.sum()) + 1
        self._token_at = array("i", [_NO_TOKEN]) * max_nodes
        self._has_children = bytearray(max_nodes)
        reachable = bytearray(len(vocab))
        for token, (left, right) in enumerate(zip(self._lefts, self._rights)):
            reachable[token] = token < 256 or (
                reachable[left]
                and reachable[right]
                and self._stay_apart(left, right, until=token)
            )
            if reachable[token]:
                node = _ROOT_NODE
                for byte in vocab[token]:
                    self._has_children[node] = True
                    node = self._children.setdefault(
                        node << 8 | byte, len(self._children) + 1
                    )
                self._token_at[node] = token

    def _number_of(self, state: bytes) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _make_room(self, state: int) -> int:
        """Reset the cache if it exceeds the limit, and return the possibly reassigned state ID."""
        if self._compiled <= self._max_transitions:
            return state
        saved_state = self._states[state]
        self._forget_states()
        return self._number_of(saved_state)

    def _forget_states(self) -> None:
        self._edges, self._compiled = array("i", [_FREE]) * _SLOTS, 0
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number_of(array("i", [_ROOT_NODE, _NO_TOKEN, 0]).tobytes())


def _sum_counts(paths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(paths.astype(np.int16), offsets[:-1], dtype=np.int64)


register_pickle_by_value(__name__)
