"""A vocabulary trie with vectorised matching from every position of a text."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd


class PieceTrie:
    """Maps sequences of symbols, each less than `n_symbols`, to piece ids. Node 0 is the root."""

    def __init__(self, pieces: Mapping[int, Sequence[int]], n_symbols: int):
        children: dict[int, int] = {}
        terminal_nodes = {}
        for piece_id, symbols in pieces.items():
            node = 0
            for symbol in symbols:
                node = children.setdefault(node * n_symbols + symbol, len(children) + 1)
            terminal_nodes[node] = piece_id
        self._n_symbols = n_symbols
        self._edges = pd.Index(np.fromiter(children, np.int64, len(children)))
        self._pieces = np.full(len(children) + 1, -1, np.int32)
        self._pieces[list(terminal_nodes)] = list(terminal_nodes.values())

    def matches(
        self, symbols: np.ndarray, next_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, inclusive end position and piece id of every match.

        Traversal moves from position p to `next_positions[p]` and stops when that is negative.
        """
        starts = ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        results = [(starts[:0], ends[:0], self._pieces[:0])]
        while len(nodes):
            nodes = self._edges.get_indexer(nodes * self._n_symbols + symbols[ends]) + 1
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero((nodes > 0) & (piece_ids >= 0))
            results.append((starts[matched], ends[matched], piece_ids[matched]))
            ends = next_positions[ends]
            active = np.flatnonzero((nodes > 0) & (ends >= 0))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))


def argsort_by_level(levels: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the stable argsort of small integer levels and the offset of each level in the sorted order."""
    order = np.argsort(
        levels.astype(np.min_scalar_type(levels.max(initial=0))), kind="stable"
    )
    return order, [0, *np.cumsum(np.bincount(levels)).tolist()]
