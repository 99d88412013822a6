from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabgrove.llm.corpus import tokenizer_path
from tabgrove.llm.packing import first_fit, pack_documents, build_padded_sequences
from tabgrove.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.llm import corpora


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=40))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(next(i for i, load in enumerate(bin_loads) if load + length <= 10))
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    assert first_fit(lengths, 10) == (bins, offsets)


def test_packs_each_token_exactly_once_without_gaps(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = corpora.make_edge_case_rows()
    df = corpora.documents(spark, rows)
    tokenizer = Tokenizer.from_file(path)
    packed_df = pack_documents(df, path, end_id=1, capacity=64, group_bytes=20_000)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter((c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in chunks)
        == expected
    )

    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert 4 * chunk.offset == len(
            sequences[chunk.sequence_id]
        ) and 4 * chunk.length == len(chunk.ids)
        sequences[chunk.sequence_id] += chunk.ids
    padded = {
        row.sequence_id: bytes(row.ids)
        for row in build_padded_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    assert padded == {
        sequence_id: ids + b"\7\0\0\0" * (64 - len(ids) // 4)
        for sequence_id, ids in sequences.items()
    }

    repacked_df = pack_documents(
        df.repartition(2, "source"), path, end_id=1, capacity=64, group_bytes=20_000
    )
    assert (
        sorted(
            repacked_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
        )
        == chunks
    )


def test_padding_is_under_one_percent_on_real_corpus(spark, medium_dir):
    chunks_pdf = packed_pieces(spark, medium_dir).toPandas()
    assert chunks_pdf.length.sum() / (2048 * chunks_pdf.sequence_id.nunique()) > 0.99


def test_query_returns_checksum_for_each_chunk(spark, tmp_path):
    rows = [*corpora.make_edge_case_rows(), (60, corpora.generate_text(5, 150_000))]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected.update(
            (doc_id, start, len(chunk), crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        )
    assert (
        Counter(
            row[:5]
            for row in packed_pieces(
                spark, corpora.write_data_dir(tmp_path, rows)
            ).collect()
        )
        == expected
    )
