"""Token counting under a unigram language model, using a trie to share work across common prefixes.

Each text is prefixed with a space and split into pre-tokens before every space that follows a
non-space character. A pre-token's count is the length of its most likely (Viterbi) segmentation,
with ties going to the shortest. A byte that no piece covers falls back to a single token.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabgrove.llm.batches import (
    WordCache,
    flatten_text_bytes,
    split_into_chunks,
    balanced_ranges,
    map_batches,
    cache_per_worker,
    split_batches,
    segment_sums,
)
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.piece_trie import PieceTrie, argsort_by_level

# The symbol that represents a space in SentencePiece vocabularies.
_SPACE_MARK = "▁"
_FALLBACK_PENALTY = 10.0
# Costs are integers so ties are exact: units of 1/1024 nat in the high bits, the token count in the low bits.
_STEPS_PER_NAT = 1024
_COUNT_BITS = 26
_BYTES_PER_TRIE = 300_000


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the log-probability of each piece in a SentencePiece model, excluding byte, control and unknown pieces.

    A unigram model stores these directly. A BPE model stores only integer ranks, which are converted
    to probabilities with Zipf's law, so the resulting token counts only approximate that model's.
    """
    model = SentencePieceProcessor(model_file=model_file)
    normal_ids = [
        i
        for i in range(len(model))
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    scores = {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
        for i in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -log(rank * harmonic_sum)
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


class UnigramCounter:
    """Counts the tokens of distinct pre-tokens, given the log-probabilities of a vocabulary."""

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)} | {
            p.encode(): s for p, s in scores.items() if p
        }
        # Pieces are stored reversed because matching walks from a node of the pre-token trie towards its root.
        self._endings = PieceTrie(
            {piece_id: piece[::-1] for piece_id, piece in enumerate(piece_scores)}, 256
        )
        quantised_costs = np.array(
            [round(-score * _STEPS_PER_NAT) for score in piece_scores.values()],
            np.int64,
        )
        self._costs = (quantised_costs << _COUNT_BITS) + 1

    def __call__(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's token count. Sorts first so that common prefixes end up in the same trie."""
        order = pc.sort_indices(pretokens).to_numpy()
        sorted_pretokens = pretokens.take(order)
        counts = np.zeros(len(pretokens), np.int64)
        for start, stop in balanced_ranges(
            pc.binary_length(sorted_pretokens).to_numpy(), _BYTES_PER_TRIE
        ):
            counts[order[start:stop]] = self._terminal_counts(
                sorted_pretokens[start:stop]
            )
        return pa.array(counts)

    def _terminal_counts(self, pretokens: pa.Array) -> np.ndarray:
        symbols, parents, depths, terminals = _build_prefix_trie(
            *flatten_text_bytes(pretokens)
        )
        end_nodes, start_nodes, piece_ids = self._endings.matches(symbols, parents)
        # Viterbi forward cost per node. The extra last entry is for the root, whose index is -1.
        best_costs = np.append(np.full(len(symbols), np.iinfo(np.int64).max), 0)
        order, level_bounds = argsort_by_level(depths[end_nodes])
        end_nodes = end_nodes[order]
        predecessors = parents[start_nodes[order]]
        costs = self._costs[piece_ids[order]]
        for start, stop in pairwise(level_bounds):
            np.minimum.at(
                best_costs,
                end_nodes[start:stop],
                best_costs[predecessors[start:stop]] + costs[start:stop],
            )
        return best_costs[terminals] & (2**_COUNT_BITS - 1)


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return `doc_id`, `n_pretokens` and `n_tokens` for every row, including rows with null or duplicate ids.

    Null or empty texts have counts of zero, and texts are never truncated. Other columns are ignored,
    and empty input returns no rows. Does not shuffle: each worker caches the counts of pre-tokens
    it has already seen and builds tries only for cache misses.
    """
    counter = UnigramCounter(scores)
    get_cache = cache_per_worker(documents.sparkSession, lambda: WordCache(counter))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten_text_bytes(batch["text"])
            is_space = data == ord(" ")
            pretokens, offsets = split_into_chunks(
                data, offsets, is_space & ~np.roll(is_space, 1)
            )
            n_tokens = segment_sums(get_cache()(pretokens).to_numpy(), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(offsets),
                    "n_tokens": n_tokens,
                }
            )

    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(_SPACE_MARK), F.lit(" "))
    )
    texts_df = select_id_and_text(documents).withColumn(
        "text", F.when(F.col("text") == "", "").otherwise(prefixed_text)
    )
    return map_batches(
        texts_df, count_batches, "doc_id long, n_pretokens long, n_tokens long"
    )


def _build_prefix_trie(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each trie node's byte, parent and depth, and each non-empty string's terminal node. The root is -1."""
    current_nodes = np.full(len(offsets) - 1, -1)
    active_strings = np.arange(len(current_nodes))
    levels = []
    n_nodes = 0
    while len(active_strings):
        positions = offsets[active_strings] + len(levels)
        edge_ids, edges = pd.factorize(
            current_nodes[active_strings] * 256 + data[positions]
        )
        current_nodes[active_strings] = n_nodes + edge_ids
        levels.append(edges)
        n_nodes += len(edges)
        active_strings = active_strings[positions + 1 < offsets[active_strings + 1]]
    parents, symbols = np.divmod(np.concatenate(levels), 256)
    return (
        symbols,
        parents,
        np.repeat(np.arange(len(levels)), list(map(len, levels))),
        current_nodes,
    )
