"""Byte-pair encoding (BPE) as a deterministic finite automaton (DFA) over tokens.

The automaton accepts exactly the token sequences that the merges can produce. A word's encoding
is the unique path whose arc labels concatenate to the word, so no merges are applied at runtime.
The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024).
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabgrove.llm.batches import (
    balanced_ranges,
    list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    split_batches,
)
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.piece_trie import PieceTrie, argsort_by_level
from tabgrove.llm.tokenizing import (
    ChunkEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)

_BYTES_PER_PASS = 200_000
_IDS_PER_PASS = 500_000


class TokenAutomaton:
    """DFA for a byte-level BPE tokenizer, with an optional end-of-word suffix.

    Construction starts from a single state with a self-loop for each base symbol. Each merge (u, v)
    adds an arc uv parallel to every path u, v, then redirects u to a copy of its target state with
    v removed. All arcs with the same label therefore share a target state, and each state is
    identified by its set of missing arcs.

    Arcs are numbered so that each token is followed by the tokens that extend it, latest merge first.
    The arcs removed by a merge then form a contiguous range, so the table only stores range endpoints.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._size = max(vocabulary.values()) + 1
        characters = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.zeros(
            (2, max(map(ord, characters)) + 1), np.int64
        )
        for character in characters:
            self._inner[ord(character)] = vocabulary[character]
            self._final[ord(character)] = vocabulary[character + suffix]
        token_symbols = {
            vocabulary[base + end]: (vocabulary[base + end],)
            for base in characters
            for end in ("", suffix)
        }
        self._arc, removed_range_ends = _assign_arc_numbers(
            list(token_symbols), merges, self._size
        )
        missing_arcs = dict.fromkeys(token_symbols, 0)
        for (left, right, token), range_end in zip(
            merges, removed_range_ends, strict=True
        ):
            range_start = int(self._arc[right])
            if (
                left in missing_arcs
                and right in missing_arcs
                and not missing_arcs[left] >> range_start & 1
            ):
                token_symbols[token], missing_arcs[token] = (
                    token_symbols[left] + token_symbols[right],
                    missing_arcs[right],
                )
                missing_arcs[left] |= (1 << range_end) - (1 << range_start)
        self._labels = PieceTrie(token_symbols, self._size)
        self._target, self._range_ends = _build_state_table(missing_arcs, self._size)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words in the byte-level alphabet. Return the token ids and each word's offset into them."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_ends = offsets[1:] - 1
        symbols = self._inner[code_points]
        next_positions = np.arange(1, len(code_points) + 1)
        symbols[word_ends], next_positions[word_ends] = (
            self._final[code_points[word_ends]],
            -1,
        )
        match_starts, match_ends, tokens = self._labels.matches(symbols, next_positions)
        # Each word prefix has exactly one path. Record its last token and that token's start for backtracking.
        last_token, token_starts = np.zeros((2, len(symbols)), np.int64)
        order, level_offsets = argsort_by_level(
            match_starts - offsets[offsets_to_segment_ids(offsets)][match_starts]
        )
        for depth, (start, stop) in enumerate(pairwise(level_offsets)):
            arcs = order[start:stop]
            if depth:
                arcs = arcs[
                    self._has_arc(
                        self._target[last_token[match_starts[arcs] - 1]], tokens[arcs]
                    )
                ]
            last_token[match_ends[arcs]], token_starts[match_ends[arcs]] = (
                tokens[arcs],
                match_starts[arcs],
            )
        on_path = np.zeros(len(symbols), np.bool_)
        positions = word_ends
        word_starts = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            unfinished = token_starts[positions] > word_starts
            positions = token_starts[positions][unfinished] - 1
            word_starts = word_starts[unfinished]
        path = np.flatnonzero(on_path)
        return last_token[path].astype(np.int32), np.searchsorted(path, offsets)

    def _has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token.

        An arc is missing if an odd number of range endpoints lie at or before it.
        """
        return (
            np.searchsorted(
                self._range_ends, states * (self._size + 1) + self._arc[tokens], "right"
            )
            % 2
            == 0
        )


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids`, matching the `tokenizers` library without adding special tokens.

    The library is only used for normalization and pre-tokenization. Special tokens in a text keep
    their ids, null or empty texts produce no ids, and null or duplicate `doc_id`s pass through.
    Texts are never truncated, other columns are ignored, and empty input returns no rows. Does not shuffle.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    automaton = TokenAutomaton(json.loads(definition)["model"])
    get_encoder = cache_per_worker(
        documents.sparkSession,
        lambda: ChunkEncoder(_build_chunk_encode_fn(definition, automaton)),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": list_array(*get_encoder()(batch["text"])),
                }
            )

    return map_batches(
        select_id_and_text(documents), encode_batches, "doc_id long, ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode token ids, including special tokens, and return `doc_id`, `ids` and `text`.

    As in the `tokenizers` library, tokens are joined with spaces if there is no decoder, and mapped
    back to bytes by a byte-level decoder. Null and unknown ids are skipped, and a null list decodes to "".
    """
    definition = read_tokenizer_definition(tokenizer_file)
    decoder_type = (json.loads(definition)["decoder"] or {}).get("type")
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder_type} is not supported.")
    tokenizer = load_tokenizer(definition)
    tokens = [
        tokenizer.id_to_token(token_id)
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    to_bytes = _token_to_bytes if decoder_type else str.encode
    id_to_bytes = pa.array(
        [token and to_bytes(token) for token in tokens] + [None], pa.binary()
    )
    separator = pa.scalar(b"" if decoder_type else b" ")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in balanced_ranges(token_counts + 1, _IDS_PER_PASS):
                batch_slice = batch.slice(start, stop - start)
                ids = batch_slice["ids"].flatten().fill_null(-1).to_numpy()
                token_bytes = id_to_bytes.take(
                    np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens))
                )
                offsets = lengths_to_offsets(token_counts[start:stop])
                if token_bytes.null_count:
                    offsets = lengths_to_offsets(
                        token_bytes.is_valid().to_numpy(zero_copy_only=False)
                    )[offsets]
                texts = pc.binary_join(
                    list_array(token_bytes.drop_null(), offsets), separator
                ).to_pylist()
                yield batch_slice.append_column(
                    "text",
                    pa.array(
                        [text.decode(errors="replace") for text in texts], pa.string()
                    ),
                )

    ids_df = encoded_df.select(
        encoded_df.doc_id.cast("long"), encoded_df.ids.cast("array<int>")
    )
    return map_batches(
        ids_df, decode_batches, "doc_id long, ids array<int>, text string"
    )


def _assign_arc_numbers(
    base_ids: list[int], merges: list[tuple[int, int, int]], vocab_size: int
) -> tuple[np.ndarray, list[int]]:
    """Return each token's arc number and, per merge (u, v), the end of the range covering v and its later extensions."""
    known_ids = set(base_ids)
    for left, right, token in merges:
        if left not in known_ids or right not in known_ids or token in known_ids:
            raise ValueError("Each merge must make a new token from two earlier ones.")
        known_ids.add(token)
    subtree_sizes = [1] * vocab_size
    range_sizes = []
    offset_from_parent = {}
    for left, right, token in reversed(merges):
        offset_from_parent[token] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[token]
        range_sizes.append(subtree_sizes[right])
    arc_numbers = np.zeros(vocab_size, np.int64)
    arc_numbers[base_ids] = lengths_to_offsets(
        np.array([subtree_sizes[base_id] for base_id in base_ids])
    )[:-1]
    for left, _, token in merges:
        arc_numbers[token] = arc_numbers[left] + offset_from_parent[token]
    return arc_numbers, [
        int(arc_numbers[right]) + count
        for (_, right, _), count in zip(merges, reversed(range_sizes), strict=True)
    ]


def _build_state_table(
    missing_arcs: dict[int, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-token bitmasks of missing arcs to target states and one sorted array of all range endpoints."""
    state_ids: dict[int, int] = {}
    target_states = np.zeros(vocab_size, np.int64)
    for token, mask in missing_arcs.items():
        target_states[token] = state_ids.setdefault(mask, len(state_ids))
    endpoints = []
    for mask, state in state_ids.items():
        boundary_bits = np.frombuffer(
            (mask ^ mask << 1).to_bytes(vocab_size // 8 + 1, "little"), np.uint8
        )
        endpoints.append(
            state * (vocab_size + 1)
            + np.flatnonzero(
                np.unpackbits(boundary_bits, bitorder="little").view(np.bool_)
            )
        )
    return target_states, np.concatenate(endpoints)


def _build_chunk_encode_fn(
    definition: str, automaton: TokenAutomaton
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes chunks of raw text into lists of token ids."""
    tokenizer = load_tokenizer(definition)
    special_token_ids = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    special_pattern = "|".join(
        map(re.escape, sorted(special_token_ids, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_slice(chunks: list[str]) -> pa.ListArray:
        words = []
        chunk_offsets = [0]
        special_ids_by_position = {}
        for chunk in chunks:
            for i, part in enumerate(special_regex.split(chunk)):
                if i % 2:
                    special_ids_by_position[len(words)] = special_token_ids[part]
                    # Any single character works as a special-token placeholder, since it encodes to exactly one id.
                    words.append("!")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            chunk_offsets.append(len(words))
        ids, offsets = automaton.encode(words)
        ids[offsets[list(special_ids_by_position)]] = list(
            special_ids_by_position.values()
        )
        return list_array(ids, offsets[chunk_offsets])

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        ranges = balanced_ranges(
            pc.binary_length(chunks).to_numpy(), _BYTES_PER_PASS
        ) or [(0, 0)]
        return pa.concat_arrays(
            [
                encode_slice(chunks[start:stop].cast(pa.string()).to_pylist())
                for start, stop in ranges
            ]
        )

    return encode_chunks


# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
