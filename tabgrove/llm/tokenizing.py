"""Tokenisation with the `tokenizers` library, cached so that each distinct chunk of text is encoded only once."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabgrove.llm.batches import (
    WordCache,
    binary_array,
    flatten_text_bytes,
    split_into_chunks,
    list_array,
    lengths_to_offsets,
    cache_per_worker,
)

_CHUNKS_PER_STRING = 64
_STRINGS_PER_CALL = 256
_PROBE_TEXT = "It's 1,024.5 km,  e.g.\n\n\tthere  and back.  \r\nÉté, été... (a.b) "


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions where byte-level tokenizers always start a new word.

    Splits before ASCII whitespace that follows a visible character, and before a full stop or
    comma that follows an ASCII letter. Returns the chunks and per-text offsets.
    """
    data, offsets = flatten_text_bytes(texts)
    return split_into_chunks(data, offsets, _word_start_mask(data))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, without truncation or padding and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file, rejecting it if its tokens would span chunks from `split_at_word_boundaries`."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    chunked_ids = (
        _encode_with_library(tokenizer, split_at_word_boundaries(pa.array([probe]))[0])
        .flatten()
        .to_pylist()
    )
    if chunked_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"The tokenizer in {path} does not split words at white space and punctuation."
        )
    return definition


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching the results of a function that maps chunks to token id lists."""

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.ListArray]):
        self._memo = WordCache(encode_chunks)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and per-text offsets."""
        chunks, offsets = split_at_word_boundaries(texts)
        ids = self._memo(chunks)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


def broadcast_library_encoder(
    spark: SparkSession, path: str
) -> Callable[[], ChunkEncoder]:
    """Return a getter for a per-worker encoder that matches the library's ids, without adding special tokens."""
    definition = read_tokenizer_definition(path)
    config = json.loads(definition)
    preserves_bytes = (
        not config["normalizer"]
        and (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    )

    def build_encoder() -> ChunkEncoder:
        tokenizer = load_tokenizer(definition)
        if not preserves_bytes:
            return ChunkEncoder(lambda chunks: _encode_with_library(tokenizer, chunks))
        lengths_by_id = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        lengths_by_id |= {
            i: len(token.content.encode())
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_byte_lengths = np.array(
            [
                lengths_by_id.get(token_id, 0)
                for token_id in range(max(lengths_by_id) + 1)
            ]
        )
        return ChunkEncoder(
            lambda chunks: _encode_joined_chunks(tokenizer, token_byte_lengths, chunks)
        )

    return cache_per_worker(spark, build_encoder)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text. Return the ids as little-endian unsigned 32-bit integers, with updated offsets."""
    return np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(
        len(offsets)
    )


def _encode_joined_chunks(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Concatenate chunks at word boundaries to reduce per-string overhead, then split the ids by byte offset."""
    data, offsets = flatten_text_bytes(chunks)
    is_string_boundary = np.append(~_word_start_mask(data)[offsets[:-1]], True)
    is_string_boundary[::_CHUNKS_PER_STRING] = True
    ids = _encode_with_library(
        tokenizer, binary_array(data, offsets[is_string_boundary])
    ).values.to_numpy()
    return list_array(
        ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
    )


def _encode_with_library(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, lengths = [np.empty(0, np.int32)], []
    for start in range(0, len(texts), _STRINGS_PER_CALL):
        strings = texts[start : start + _STRINGS_PER_CALL].cast(pa.string()).to_pylist()
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        lengths.extend(map(len, id_lists))
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
    return list_array(
        np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
    )
