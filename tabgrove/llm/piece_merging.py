"""SentencePiece BPE: repeatedly merge the adjacent pair that forms the highest-scoring piece, leftmost on ties."""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tabgrove.llm.batches import (
    WordCache,
    flatten_text_bytes,
    split_into_chunks,
    list_array,
    lengths_to_offsets,
)
from tabgrove.llm.piece_model import PieceKind, PieceModel
from tabgrove.llm.prefix_matching import (
    LiteralTrie,
    find_longest_matches,
    expand_ranges,
)

# Chunks up to this many characters use a vectorised merge, one pair per chunk per step. Longer ones each use a heap.
_SHORT_CHUNK_LENGTH = 64
_SYMBOL_BITS = 31
_MERGED_SENTINEL = -1


class PieceMerger:
    """Tokenises normalised texts into pieces.

    A symbol is either a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size. Such characters fall back to one piece per byte: the matching byte piece, or the
    unknown piece if the model has no byte pieces. `widths` holds the number of normalised bytes that
    each id represents.

    User-defined pieces, such as chat turn markers, are extracted first by leftmost-longest matching
    and are never merged.
    """

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        piece_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == PieceKind.NORMAL
        }
        symbols = {
            char: len(pieces) + ord(char) for text in piece_ids for char in text
        } | piece_ids
        merges = {
            symbols[text[:split]] << _SYMBOL_BITS | symbols[text[split:]]: piece_id
            for text, piece_id in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        self._n_pieces, self._merges = len(pieces), merges
        self._pairs = pd.Index(np.fromiter(merges, np.int64, len(merges)))
        self._results = np.array([*merges.values(), len(pieces)])
        self._ranks = np.unique(
            [*(-piece.score for piece in pieces), np.inf], return_inverse=True
        )[1]

        self._letters = np.arange(len(pieces), len(pieces) + 0x110000, dtype=np.int32)
        self._may_join = np.zeros((256, 256), np.bool_)
        self._may_join[:, 0x80:0xC0] = True
        for text, piece_id in piece_ids.items():
            if len(text) == 1:
                self._letters[ord(text)] = piece_id
        for left, right in {pair for text in piece_ids for pair in pairwise(text)}:
            self._may_join[left.encode()[-1], right.encode()[0]] = True

        self.unknown_id = [piece.kind for piece in pieces].index(PieceKind.UNKNOWN)
        byte_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == PieceKind.BYTE
        }
        self._byte_ids = np.array(
            [byte_ids.get(f"<0x{byte:02X}>", self.unknown_id) for byte in range(256)],
            np.int32,
        )
        self.widths = np.array(
            [len(p.text.encode()) if p.spells_itself else 1 for p in pieces], np.int32
        )

        self._defined_ids = np.flatnonzero(
            [piece.kind == PieceKind.USER_DEFINED for piece in pieces]
        )
        user_defined_texts = [
            pieces[piece_id].text.encode() for piece_id in self._defined_ids
        ]
        self._defined_texts = pa.array(user_defined_texts, pa.binary())
        self._defined = LiteralTrie(user_defined_texts)
        self._memo = WordCache(self._merged_chunks)

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them.

        A merge cannot span two characters that are never adjacent in any piece. Texts are split into
        chunks at those boundaries, and each distinct chunk is merged only once.
        """
        is_boundary = np.ones(len(data) + 1, np.bool_)
        is_boundary[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        starts, stops, _ = find_longest_matches(self._defined, data, offsets).leftmost()
        is_boundary[expand_ranges(starts, stops - starts)] = False
        is_boundary[starts] = is_boundary[stops] = True
        chunks, chunk_offsets = split_into_chunks(data, offsets, is_boundary[:-1])
        token_ids = self._memo(chunks)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            chunk_offsets
        ].astype(np.int64)

    def _merged_chunks(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(chunks)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        symbols = self._letters[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ].astype(np.int64)
        bounds = np.searchsorted(char_starts, offsets)
        lengths = np.diff(bounds)
        is_short = lengths <= _SHORT_CHUNK_LENGTH
        self._merge_side_by_side(
            symbols, np.flatnonzero(is_short.repeat(lengths)), lengths[is_short]
        )
        for start, stop in zip(
            bounds[:-1][~is_short], bounds[1:][~is_short], strict=True
        ):
            symbols[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())
        match_indices = (
            pc.index_in(chunks, self._defined_texts).fill_null(-1).to_numpy()
        )
        user_defined_chunks = np.flatnonzero(match_indices >= 0)
        symbols[
            expand_ranges(bounds[user_defined_chunks], lengths[user_defined_chunks])
        ] = _MERGED_SENTINEL
        symbols[bounds[user_defined_chunks]] = self._defined_ids[
            match_indices[user_defined_chunks]
        ]

        symbol_per_byte = symbols.repeat(np.diff(char_starts, append=len(data)))
        is_byte_fallback = symbol_per_byte >= self._n_pieces
        is_piece_start = is_byte_fallback.copy()
        is_piece_start[char_starts] = symbols != _MERGED_SENTINEL
        token_ids = np.where(is_byte_fallback, self._byte_ids[data], symbol_per_byte)[
            is_piece_start
        ]
        return list_array(
            token_ids.astype(np.int32), lengths_to_offsets(is_piece_start)[offsets]
        )

    def _joined(
        self, left_symbols: np.ndarray, right_symbols: np.ndarray
    ) -> np.ndarray:
        """Look up the merged piece id for each symbol pair, or the vocabulary size if the pair has no merge."""
        return self._results[
            self._pairs.get_indexer(left_symbols << _SYMBOL_BITS | right_symbols)
        ]

    def _merge_side_by_side(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorised merges, in place, to the chunks of the given `lengths` whose symbols are at `positions`."""
        no_merge = self._n_pieces
        merged_ids = np.full(len(positions), no_merge)
        merged_ids[:-1] = self._joined(symbols[positions[:-1]], symbols[positions[1:]])
        merged_ids[np.cumsum(lengths) - 1] = no_merge
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            priorities = self._ranks[merged_ids] << 32 | np.arange(len(positions))
            best = np.minimum.reduceat(priorities, bounds[:-1]) & 0xFFFFFFFF
            has_merge = merged_ids[best] != no_merge
            is_active = has_merge.repeat(lengths)
            best = best[has_merge]
            symbols[positions[best]], symbols[positions[best + 1]] = (
                merged_ids[best],
                _MERGED_SENTINEL,
            )
            merged_ids[best], is_active[best + 1] = no_merge, False
            left_pairs = best[best > bounds[:-1][has_merge]] - 1
            right_pairs = best[best + 2 < bounds[1:][has_merge]]
            merged_ids[left_pairs] = self._joined(
                symbols[positions[left_pairs]], symbols[positions[left_pairs + 1]]
            )
            merged_ids[right_pairs] = self._joined(
                symbols[positions[right_pairs]], symbols[positions[right_pairs + 2]]
            )
            positions = positions[is_active]
            merged_ids = merged_ids[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        end, heap = len(symbols), []
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < end:
                piece_id = self._merges.get(
                    symbols[left] << _SYMBOL_BITS | symbols[right]
                )
                if piece_id is not None:
                    heapq.heappush(
                        heap,
                        (
                            self._ranks.item(piece_id),
                            left,
                            right,
                            symbols[left],
                            symbols[right],
                            piece_id,
                        ),
                    )

        for left in range(end - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, piece_id = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = piece_id, _MERGED_SENTINEL
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols
