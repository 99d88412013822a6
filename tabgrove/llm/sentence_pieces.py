"""SentencePiece encoding with byte offsets into the original text, and decoding of ids back to text.

Normalisation records the source offset of every output byte. A piece's span is looked up in that
alignment at the piece's first byte, so labels on the raw text, such as secrets or toxic passages,
can be mapped to tokens even where the model rewrites, adds or drops characters.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    binary_array,
    flatten_text_bytes,
    limit_arrow_batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    split_batches,
)
from tabgrove.llm.corpus import select_id_and_text, sanitize_text
from tabgrove.llm.normalising import Normaliser
from tabgrove.llm.piece_merging import PieceMerger
from tabgrove.llm.piece_model import Piece, PieceKind, PieceModel, read_piece_model

# The alignment stores several numbers per input byte, so use smaller slices than the default.
_SLICE_BYTES = 2 * 2**20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_with_offsets(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's text and return `doc_id`, the token `ids` (without BOS or EOS) and their `bounds`.

    Piece i covers the UTF-8 bytes from `bounds[i]` up to `bounds[i + 1]`. When one character yields
    several pieces, the last covers its bytes and the others have empty spans. Characters dropped by
    the model are assigned to an adjacent piece, but spaces trimmed from the ends of the text are not.

    A null or empty text has no ids and a single bound of 0. Texts are never truncated, and memory use
    is proportional to text length. Rows with null or duplicate ids are encoded normally, other
    columns are ignored, and empty input returns no rows. Does not shuffle.
    """
    model = read_piece_model(model_file)
    get_encoder = cache_per_worker(documents.sparkSession, lambda: OffsetEncoder(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], *get_encoder()(batch["text"])],
                ["doc_id", "ids", "bounds"],
            )

    return map_batches(
        select_id_and_text(documents),
        encode,
        "doc_id long, ids array<int>, bounds array<int>",
    )


def encode_with_span_mask(
    documents: DataFrame, model_file: str, spans: Column
) -> DataFrame:
    """Encode like `encode_with_offsets`, adding a `marked` mask of the pieces that overlap the row's `spans`.

    `spans` is an array of structs with a `start` and an exclusive `end` in code points, as produced
    by the secret scan, so `marked` can exclude those passages from a training loss. A character inside
    a span marks all of its pieces. Spans may overlap and need not be sorted. Null spans, empty spans
    and ranges outside the text are ignored. Does not shuffle.
    """
    model = read_piece_model(model_file)
    get_encoder = cache_per_worker(documents.sparkSession, lambda: OffsetEncoder(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            ids, bounds = get_encoder()(batch["text"])
            piece_mask = _span_piece_mask(
                bounds, *_span_byte_mask(batch["text"], batch["spans"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "bounds": bounds,
                    "marked": piece_mask,
                }
            )

    non_empty_spans = F.filter(spans, lambda span: span["start"] < span["end"]).alias(
        "spans"
    )
    input_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), non_empty_spans
    )
    return map_batches(
        input_df,
        encode,
        "doc_id long, ids array<int>, bounds array<int>, marked array<boolean>",
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    Null arrays, null elements and control pieces produce no text. Each byte piece that is not part
    of a valid character decodes to U+FFFD. An out-of-vocabulary id fails the job.
    """
    model = read_piece_model(model_file)
    get_decoder = cache_per_worker(encoded_df.sparkSession, lambda: PieceDecoder(model))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_decoder()(ids)

    limit_arrow_batches(encoded_df.sparkSession)
    return encoded_df.withColumn("text", decode("ids"))


def overlapping_piece_range(bounds: Column, start: Column, end: Column) -> Column:
    """Return the range of pieces that overlap bytes [`start`, `end`) as a struct of `first` and `stop`.

    Both offsets must be on character boundaries. The range includes all pieces of each character between them.
    """
    n_pieces = F.size(bounds) - 1
    n_before_start, n_before_end = (
        F.size(F.filter(bounds, lambda bound: bound < limit)) for limit in (start, end)
    )
    first = F.when(F.array_contains(bounds, start), n_before_start).otherwise(
        F.greatest(n_before_start - 1, F.lit(0))
    )
    return F.struct(first.alias("first"), F.least(n_before_end, n_pieces).alias("stop"))


class OffsetEncoder:
    """Encodes a batch of texts into lists of token ids and lists of byte offsets."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model.normalisation)
        self._merger = PieceMerger(model)

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        aligned = self._normalise(texts)
        ids, offsets = self._merger(aligned.data, aligned.offsets)
        starts = aligned.sources[lengths_to_offsets(self._merger.widths[ids])[:-1]]

        unknown_indices = np.flatnonzero(ids == self._merger.unknown_id)
        repeated_unknowns = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        if len(repeated_unknowns):
            ids = np.delete(ids, repeated_unknowns)
            starts = np.delete(starts, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)

        text_starts = flatten_text_bytes(texts)[1][:-1].astype(np.int32)
        bounds = np.insert(starts, offsets[1:], aligned.ends) - text_starts.repeat(
            np.diff(offsets) + 1
        )
        return list_array(ids, offsets), list_array(
            bounds, offsets + np.arange(len(offsets))
        )


class PieceDecoder:
    """Decodes a batch of token id lists into texts, stripping the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        rules = model.normalisation

        def piece_to_bytes(piece: Piece, is_leading: bool) -> bytes:
            if piece.kind == PieceKind.BYTE:
                return (
                    "�".encode()
                    if is_leading and _is_continuation_byte(piece)
                    else bytes.fromhex(piece.text[3:5])
                )
            if not piece.spells_itself:
                return (
                    model.unknown_text.encode()
                    if piece.kind == PieceKind.UNKNOWN
                    else b""
                )
            strips_space = is_leading and (
                rules.adds_leading_space or rules.collapses_spaces
            )
            return (
                piece.text.removeprefix(" ") if strips_space else piece.text
            ).encode()

        inner_forms, leading_forms = (
            [piece_to_bytes(piece, is_leading) for piece in model.pieces]
            for is_leading in (False, True)
        )
        self._spellings = pa.array(inner_forms + leading_forms, pa.large_binary())
        self._opens_text = np.array(
            [
                bool(form)
                for form in (leading_forms if rules.collapses_spaces else inner_forms)
            ]
        )
        self._is_control = np.array(
            [piece.kind == PieceKind.CONTROL for piece in model.pieces]
        )
        self._continues = np.array(
            [_is_continuation_byte(piece) for piece in model.pieces]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if ids.null_count:
            ids, offsets = (
                ids.drop_null(),
                lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        ids = ids.to_numpy()
        vocab_size = len(self._opens_text)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Ids must be from 0 to {vocab_size - 1}.")
        non_empty_cumsum = lengths_to_offsets(self._opens_text[ids])
        is_leading = non_empty_cumsum[:-1] == non_empty_cumsum[offsets[:-1]].repeat(
            np.diff(offsets)
        )
        # A UTF-8 sequence cannot span a control piece, so a continuation byte after one is invalid, as at text start.
        after_control = np.flatnonzero(self._is_control[ids[:-1]]) + 1
        is_leading[after_control] |= self._continues[ids[after_control]]
        data, piece_offsets = flatten_text_bytes(
            self._spellings.take(np.where(is_leading, ids + vocab_size, ids))
        )
        return _decode_utf8(binary_array(data, piece_offsets[offsets]))


def _span_byte_mask(
    texts: pa.Array, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert code point spans to a byte mask over the concatenated texts. Return the mask and the text offsets."""
    data, offsets = flatten_text_bytes(texts)
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_chars = np.searchsorted(char_starts, offsets)
    row_indices = pc.list_parent_indices(spans).to_numpy()
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    text_lengths = np.diff(first_chars)[row_indices]
    for field_name, delta in (("start", 1), ("end", -1)):
        positions = spans.flatten().field(field_name).to_numpy().clip(0, text_lengths)
        np.add.at(
            coverage_deltas, char_starts[first_chars[row_indices] + positions], delta
        )
    return coverage_deltas[:-1].cumsum() > 0, offsets


def _span_piece_mask(
    bounds: pa.ListArray, is_covered: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Flag the pieces that contain a covered byte. A zero-width piece takes the flag of the next character."""
    offsets = bounds.offsets.to_numpy()
    row_indices = offsets_to_segment_ids(offsets)
    positions = bounds.values.to_numpy() + text_offsets[row_indices]
    piece_indices = np.flatnonzero(row_indices[:-1] == row_indices[1:])
    starts = positions[piece_indices]
    covered_cumsum = lengths_to_offsets(is_covered)
    stops = np.minimum(
        np.maximum(positions[piece_indices + 1], starts + 1),
        text_offsets[row_indices[piece_indices] + 1],
    )
    return list_array(
        covered_cumsum[stops] > covered_cumsum[starts],
        offsets - np.arange(len(offsets)),
    )


def _is_continuation_byte(piece: Piece) -> bool:
    return piece.kind == PieceKind.BYTE and piece.text[3] in "89AB"


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape") for raw in byte_strings.to_pylist()
        )
        return pa.array([_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.string())
