"""Batched SentencePiece normalisation that tracks the source offset of each output byte."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabgrove.llm.batches import flatten_text_bytes, lengths_to_offsets
from tabgrove.llm.piece_model import SPACE_MARK, NormalisationSpec
from tabgrove.llm.prefix_matching import (
    LiteralTrie,
    find_longest_matches,
    expand_ranges,
)

_SPACE = ord(" ")


class Aligned(NamedTuple):
    """Concatenated normalised texts, aligned to the input. Text i is `data[offsets[i]:offsets[i + 1]]`.

    `sources` maps each output byte to the start of the character or mapped sequence that produced it,
    as an offset into the concatenated input. `ends` holds the end offset of each text's last source.
    `replaced` holds the input offsets of sequences that the character map deleted or replaced with
    anything other than a single space.
    """

    data: np.ndarray
    sources: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    replaced: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the texts with the bytes at `positions` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        data = np.delete(self.data, positions)
        sources = np.delete(self.sources, positions)
        return self._replace(data=data, sources=sources, offsets=offsets)


class CharacterMap:
    """A precompiled character map: a double-array trie of byte sequences, followed by their replacements.

    Each trie unit stores its label in the low byte, an end-of-sequence flag in bit 8, and the offset
    to its children from bit 10 up, scaled by 256 if bit 9 is set. Bit 31 marks a unit that stores the
    offset of a replacement instead. Replacements are null-terminated.

    A `protected` string takes precedence over sequences starting at the same position, and maps to itself.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(
            compiled[4 : 4 + trie_bytes] or bytes(1024), "<u4"
        ).astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._values = np.full(len(units), -1)
        final_states = np.flatnonzero(units & 0x80000100 == 0x100)
        self._values[final_states] = units[self._children[final_states]] & 0x7FFFFFFF
        labels = np.arange(256)
        self.opens_match = (
            (self.step(np.zeros_like(labels), labels) >= 0)
            & (labels > 0)
            & (labels & 0xC0 != 0x80)
        )

        replacements = [
            compiled[4 + trie_bytes :],
            *(string + b"\0" for string in protected),
        ]
        self._protected = LiteralTrie(protected)
        self._protected_values = np.cumsum(list(map(len, replacements)))
        self._replacements = np.frombuffer(b"".join(replacements), np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        units = self._children[states] ^ labels
        return np.where(self._labels[units] == labels, units, -1)

    def value_at(self, states: np.ndarray) -> np.ndarray:
        return self._values[states]

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Replace leftmost-longest matches from the map, copying unmatched characters unchanged."""
        sources = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        protected_matches = find_longest_matches(self._protected, data, offsets)
        protected_matches = protected_matches._replace(
            values=self._protected_values[protected_matches.values]
        )
        starts, stops, values = protected_matches.or_else(
            find_longest_matches(self, data, offsets)
        ).leftmost()
        if not len(starts):
            return Aligned(data, sources, offsets, offsets[1:], starts)
        lengths = self._terminators[np.searchsorted(self._terminators, values)] - values
        repeats = np.ones(len(data), np.int32)
        repeats[expand_ranges(starts, stops - starts)] = 0
        repeats[starts] = lengths
        output_offsets = lengths_to_offsets(repeats)
        output = np.repeat(data, repeats)
        output[expand_ranges(output_offsets[starts], lengths)] = self._replacements[
            expand_ranges(values, lengths)
        ]
        replaced = starts[(lengths != 1) | (self._replacements[values] != _SPACE)]
        return Aligned(
            output,
            np.repeat(sources, repeats),
            output_offsets[offsets],
            offsets[1:],
            replaced,
        )


class Normaliser:
    """Applies a model's character map and whitespace rules.

    Spaces remain single bytes. If the model escapes spaces, a literal `SPACE_MARK` in the text is the
    same symbol as a space, so it is converted to one.
    """

    def __init__(self, rules: NormalisationSpec):
        self._rules = rules
        self._map = CharacterMap(rules.character_map, rules.protected)

    def __call__(self, texts: pa.Array) -> Aligned:
        data, offsets = flatten_text_bytes(texts)
        aligned = self._map.apply(data, offsets)
        is_nonempty = np.diff(offsets) > 0
        source_starts = offsets[:-1]
        if self._rules.collapses_spaces:
            aligned = _collapse_spaces(aligned)
        if self._rules.marks_spaces:
            aligned = _replace_space_marks(aligned)
        if self._rules.collapses_spaces:
            aligned = _strip_trailing_spaces(aligned)
            is_nonempty = np.diff(aligned.offsets) > 0
            source_starts = _skip_leading_spaces(aligned, source_starts)
        if not self._rules.adds_leading_space:
            return aligned
        insert_positions = aligned.offsets[:-1][is_nonempty]
        return aligned._replace(
            data=np.insert(aligned.data, insert_positions, _SPACE),
            sources=np.insert(
                aligned.sources, insert_positions, source_starts[is_nonempty]
            ),
            offsets=aligned.offsets + lengths_to_offsets(is_nonempty),
        )


def _find_space_runs(texts: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position of each space and the start and end of its run. Runs never cross text boundaries."""
    spaces = np.flatnonzero(texts.data == _SPACE)
    run_start_indices = np.flatnonzero(
        (np.diff(spaces, prepend=-2) > 1) | np.isin(spaces, texts.offsets)
    )
    lengths = np.diff(run_start_indices, append=len(spaces))
    return (
        spaces,
        spaces[run_start_indices].repeat(lengths),
        (spaces[run_start_indices] + lengths).repeat(lengths),
    )


def _collapse_spaces(texts: Aligned) -> Aligned:
    """Remove leading spaces, and spaces that follow a space from a different source offset."""
    spaces, run_starts, _ = _find_space_runs(texts)
    is_repeat = texts.sources[spaces] != texts.sources[run_starts]
    return texts.without(spaces[is_repeat | np.isin(run_starts, texts.offsets)])


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    spaces, run_starts, run_ends = _find_space_runs(texts)
    is_trailing = np.isin(run_ends, texts.offsets)
    ends = texts.ends.copy()
    ends[np.searchsorted(texts.offsets, spaces[is_trailing], "right") - 1] = (
        texts.sources[run_starts[is_trailing]]
    )
    return texts._replace(ends=ends).without(spaces[is_trailing])


def _replace_space_marks(texts: Aligned) -> Aligned:
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    marks = np.flatnonzero(texts.data == first_byte)
    marks = marks[
        (texts.data[marks + 1] == second_byte) & (texts.data[marks + 2] == third_byte)
    ]
    data = texts.data.copy()
    data[marks] = _SPACE
    return texts._replace(data=data).without(
        expand_ranges(marks + 1, np.full(len(marks), 2))
    )


def _skip_leading_spaces(texts: Aligned, source_starts: np.ndarray) -> np.ndarray:
    """Return each text's first source offset that does not map to a single space, even if it left no output."""
    first_retained = np.append(texts.sources, texts.ends[-1:])[texts.offsets[:-1]]
    return np.minimum(
        first_retained,
        np.append(texts.replaced, texts.ends[-1:])[
            np.searchsorted(texts.replaced, source_starts)
        ],
    )
