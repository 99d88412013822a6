"""Longest-prefix matching at every character of a batch of texts, in a single vectorised trie traversal."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

from tabgrove.llm.batches import lengths_to_offsets


class Trie(Protocol):
    """Maps byte sequences to values. State 0 is the root; `opens_match` flags the bytes that can start a match."""

    opens_match: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the next state for each state and input byte, or -1 if there is no transition."""

    def value_at(self, states: np.ndarray) -> np.ndarray:
        """Return the value stored at each state, or -1 if the state is not terminal."""


class LiteralTrie:
    """A trie of UTF-8 strings that maps each string to its index in the input."""

    def __init__(self, strings: Sequence[bytes]):
        states = {b"": 0}
        for string in strings:
            for length in range(1, len(string) + 1):
                states.setdefault(string[:length], len(states))
        self._children = np.full((len(states), 256), -1, np.int32)
        self._values = np.full(len(states), -1)
        for prefix, state in states.items():
            if prefix:
                self._children[states[prefix[:-1]], prefix[-1]] = state
        self._values[[states[string] for string in strings]] = np.arange(len(strings))
        self.opens_match = self._children[0] >= 0

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._children[states, labels]

    def value_at(self, states: np.ndarray) -> np.ndarray:
        return self._values[states]


class Matches(NamedTuple):
    """Matched byte ranges, sorted by start offset, with the trie value of each."""

    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray) -> "Matches":
        """Select matches by boolean mask or index array."""
        return Matches(*(field[selector] for field in self))

    def or_else(self, fallback: "Matches") -> "Matches":
        """Merge with `fallback`, preferring these matches when start offsets are equal."""
        combined = Matches(*map(np.concatenate, zip(self, fallback, strict=True)))
        return combined.where(np.unique(combined.starts, return_index=True)[1])

    def leftmost(self) -> "Matches":
        """Greedily select non-overlapping matches from left to right. Only overlapping matches need the loop."""
        selected = np.ones(len(self.starts), np.bool_)
        selected[1:] = self.starts[1:] >= np.maximum.accumulate(self.stops)[:-1]
        last_stop = 0
        for i in np.flatnonzero(~selected).tolist():
            if selected[i - 1]:
                last_stop = self.stops[i - 1]
            selected[i] = self.starts[i] >= last_stop
        return self.where(selected)


def find_longest_matches(trie: Trie, data: np.ndarray, offsets: np.ndarray) -> Matches:
    """Find the longest match, if any, at each position. Matches may overlap but never cross a text boundary."""
    starts = (
        np.flatnonzero(trie.opens_match[data])
        if trie.opens_match.any()
        else np.empty(0, np.int64)
    )
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    stops = starts.copy()
    values = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    positions = starts
    states = np.zeros(len(starts), np.int64)
    while len(active):
        states = trie.step(states, data[positions])
        positions = positions + 1
        state_values = trie.value_at(states)
        is_terminal = (states >= 0) & (state_values >= 0)
        stops[active[is_terminal]], values[active[is_terminal]] = (
            positions[is_terminal],
            state_values[is_terminal],
        )
        can_advance = (states >= 0) & (positions < text_ends[active])
        active = active[can_advance]
        positions = positions[can_advance]
        states = states[can_advance]
    return Matches(starts, stops, values).where(stops > starts)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
