"""Re-Pair compression: encode a sequence of ids as a grammar in which each rule replaces a frequent symbol pair."""

from dataclasses import dataclass

import numpy as np

from tabgrove.llm.batches import lengths_to_offsets
from tabgrove.models.draws import mix64

# A rule is stored as two symbols and a length, so a rarer pair would cost more than it saves.
MIN_RULE_USES = 5

# Each round replaces the pairs whose count is within this many doublings of the highest count.
_ROUND_SPAN = 3
_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar.

    Symbol s expands to the id `terminals[s]` if it is a terminal, and otherwise to the pair
    `rules[s - len(terminals)]`. `lengths` holds the number of ids that each rule expands to, and
    `sequence` holds the top-level symbols that expand to the full input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @property
    def symbol_bits(self) -> int:
        """The number of bits needed per symbol, with a minimum of 8."""
        return max((len(self.terminals) + len(self.rules) - 1).bit_length(), 8)

    def decode(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the concatenated ids of the given input ranges, expanding only the symbols that overlap them."""
        symbol_lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int32), self.lengths.astype(np.int32)]
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        symbol_starts = np.searchsorted(offsets, starts, "right") - 1
        symbol_stops = np.searchsorted(offsets, stops)
        chunks = [np.empty(0, self.terminals.dtype)]
        for start, stop, lo, hi in zip(
            starts, stops, symbol_starts, symbol_stops, strict=True
        ):
            expanded = self._expand(
                self.sequence[lo:hi], offsets[lo : hi + 1] - offsets[lo], symbol_lengths
            )
            chunks.append(expanded[start - offsets[lo] : stop - offsets[lo]])
        return np.concatenate(chunks)

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, symbol_lengths: np.ndarray
    ) -> np.ndarray:
        """Expand symbols top-down into ids, using the stored lengths to find the offset of each right child."""
        n_terminals = len(self.terminals)
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        leaves = np.empty(offsets[-1], symbols.dtype)
        positions = offsets[:-1]
        while len(symbols):
            leaves[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols.take(nonterminal_indices).astype(np.intp) - n_terminals
            positions = positions.take(nonterminal_indices)
            left_symbols = left_children.take(rule_ids)
            symbols = np.concatenate([left_symbols, right_children.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left_symbols)]
            )
        return self.terminals.take(leaves)


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace the most frequent pairs with new symbols until no pair occurs `MIN_RULE_USES` times.

    Each round replaces all pairs close to the highest frequency at once; where two overlap, the more
    frequent one takes priority. Only pairs adjacent to a replacement are recomputed. A position whose
    pair is too rare is never revisited, since any pair that could form there is at least as rare.
    """
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used).astype("<u4")
    symbols = (np.cumsum(is_used) - 1).astype("<u4").take(ids)
    keep_mask = np.ones(len(ids), np.bool_)
    rules = [np.empty((0, 2), "<u4")]
    symbol_lengths = np.ones(len(terminals), "<u4")
    # For each active position, track the indices of its two symbols and the id of the pair they form.
    left_indices = np.arange(max(len(ids) - 1, 0), dtype=np.int32)
    right_indices = left_indices + 1
    pair_ids, pair_table = _assign_pair_ids(symbols[:-1], symbols[1:])
    while len(active := np.flatnonzero(pair_ids >= 0)):
        left_indices = left_indices.take(active)
        right_indices = right_indices.take(active)
        pair_ids = pair_ids.take(active)
        overlaps_next = np.append(right_indices[:-1] == left_indices[1:], False)
        positions, counts = _select_replacement_positions(
            pair_ids, overlaps_next, len(pair_table)
        )
        is_rule = np.bincount(pair_ids[positions], minlength=len(pair_table)) > 0
        symbols[left_indices[positions]], keep_mask[right_indices[positions]] = (
            len(symbol_lengths) - 1 + np.cumsum(is_rule)
        )[pair_ids[positions]], False
        rules.append(pair_table[is_rule])
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1, dtype="<u4")
        )

        is_frequent = counts >= MIN_RULE_USES
        pair_ids = np.where(
            is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1
        ).take(pair_ids)
        pair_table = pair_table[is_frequent]
        prev_positions = positions[overlaps_next[positions - 1]] - 1
        next_positions = positions[overlaps_next[positions]] + 1
        left_indices[next_positions], is_changed = left_indices[
            next_positions - 1
        ], np.zeros(len(pair_ids), np.bool_)
        is_changed[prev_positions] = is_changed[next_positions] = True
        changed = np.flatnonzero(is_changed)
        new_pair_ids, new_pairs = _assign_pair_ids(
            symbols[left_indices[changed]],
            symbols[right_indices[changed]],
            len(pair_table),
        )
        pair_ids[positions], pair_ids[changed], pair_table = (
            -1,
            new_pair_ids,
            np.concatenate([pair_table, new_pairs]),
        )
    return Grammar(
        terminals,
        np.concatenate(rules),
        symbol_lengths[len(terminals) :],
        symbols[keep_mask],
    )


def pack_symbols(symbols: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack symbols using `bit_width` bits each (8 to 32), least significant bit first."""
    bit_matrix = np.unpackbits(
        symbols.astype("<u4").ravel().view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width].ravel(), bitorder="little").tobytes()


def unpack_symbols(packed: bytes, bit_width: int) -> np.ndarray:
    """Decode symbols packed by `pack_symbols`."""
    bit_offsets = np.arange(8 * len(packed) // bit_width) * bit_width
    words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & 2**bit_width - 1).astype(
        "<u4"
    )


def _assign_pair_ids(
    left_symbols: np.ndarray, right_symbols: np.ndarray, start_id: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair id at each position (-1 if too rare for a rule) and the frequent pairs in id order."""
    symbol_bits = int(
        max(left_symbols.max(initial=0), right_symbols.max(initial=0))
    ).bit_length()
    keys = left_symbols.astype(np.int64) << symbol_bits | right_symbols
    position_bits = len(left_symbols).bit_length()
    if 2 * symbol_bits + position_bits < 64:
        # Sorting keys with their positions packed into the low bits is several times faster than argsort.
        packed_keys = np.sort(keys << position_bits | np.arange(len(keys)))
        order = packed_keys & 2**position_bits - 1
        keys = packed_keys >> position_bits
    else:
        order, keys = np.argsort(keys), np.sort(keys)
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    counts = np.diff(group_starts, append=len(keys))
    is_frequent = counts >= MIN_RULE_USES
    pair_ids = np.empty(len(keys), np.int32)
    pair_ids[order] = np.where(
        is_frequent, np.cumsum(is_frequent, dtype=np.int32) + start_id - 1, -1
    ).repeat(counts)
    representatives = order[group_starts[is_frequent]]
    return pair_ids, np.stack(
        [left_symbols[representatives], right_symbols[representatives]], axis=1
    )


def _select_replacement_positions(
    pair_ids: np.ndarray, overlaps_next: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to replace in this round and the non-overlapping occurrence count of each pair."""
    # In a run of identical symbols, every second pair overlaps the previous one.
    repeats = np.flatnonzero(overlaps_next[:-1] & (pair_ids[:-1] == pair_ids[1:])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    overlapping = repeats[(repeats - run_starts) % 2 == 0]
    counts = np.bincount(pair_ids, minlength=n_pairs) - np.bincount(
        pair_ids[overlapping], minlength=n_pairs
    )

    # Break near-ties by hash, so that a heavily duplicated passage is compressed along its whole length at once.
    levels = (_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(np.int64)
    pair_priorities = levels << 48 | (
        mix64(np.arange(n_pairs, dtype=np.uint64)) >> np.uint64(16)
    ).view(np.int64)
    is_eligible = (counts >= MIN_RULE_USES) & (
        levels > levels.max() - _ROUND_SPAN * _LEVELS_PER_DOUBLING
    )
    is_candidate = is_eligible.take(pair_ids)
    is_candidate[overlapping] = False
    positions = np.flatnonzero(is_candidate)
    priorities = pair_priorities.take(pair_ids.take(positions))
    is_selected = np.ones(len(positions), np.bool_)
    has_conflict = (np.diff(positions) == 1) & overlaps_next.take(positions[:-1])
    is_selected[1:] &= ~has_conflict | (priorities[1:] > priorities[:-1])
    is_selected[:-1] &= ~has_conflict | (priorities[:-1] >= priorities[1:])
    positions = positions[is_selected]
    selected_pair_ids = pair_ids.take(positions)
    return (
        positions[
            (np.bincount(selected_pair_ids, minlength=n_pairs) >= MIN_RULE_USES).take(
                selected_pair_ids
            )
        ],
        counts,
    )
