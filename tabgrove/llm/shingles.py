"""Word shingles as 64-bit hashes.

Text is split into words on ASCII whitespace, and A-Z are lowercased. A text with fewer words than
the shingle width yields a single shingle of all its words, and a text without words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabgrove.llm.batches import split_words, lengths_to_offsets, word_hashes
from tabgrove.models.draws import mix64

_WHITESPACE = b" \t\n\v\f\r"
# Odd multiplier for the rolling hash: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `width` words, including duplicates. Return the hashes and per-text offsets."""
    words = split_words(pc.ascii_lower(texts), _WHITESPACE)
    encoded_words = words.values.dictionary_encode()
    vocab_hashes = word_hashes(encoded_words.dictionary)
    n_words = np.diff(words.offsets)
    # Zero padding after each text completes a short text's shingle and keeps shingles from spanning texts.
    padding_offsets = np.arange(len(texts)) * width
    padded = np.zeros(len(encoded_words) + len(texts) * width + width, np.uint64)
    padded[np.arange(len(encoded_words)) + np.repeat(padding_offsets, n_words)] = (
        vocab_hashes[encoded_words.indices.to_numpy()]
    )
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - width]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = lengths_to_offsets(n_shingles)
    index_shifts = words.offsets[:-1] + padding_offsets - offsets[:-1]
    return (
        mix64(
            rolling_hashes[np.arange(offsets[-1]) + np.repeat(index_shifts, n_shingles)]
        ),
        offsets,
    )


def deduplicate_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, with updated offsets. Sorts `hashes` in place."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, np.bool_)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
