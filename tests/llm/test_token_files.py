from collections import Counter
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabgrove.llm import batches, queries
from tabgrove.llm.batches import WordCache
from tabgrove.llm.corpus import tokenizer_path
from tabgrove.llm.grammar import MIN_RULE_USES, compress, pack_symbols, unpack_symbols
from tabgrove.llm.queries import BYTE_TOKENIZER
from tabgrove.llm.token_files import read_token_files, write_token_files
from tabgrove.llm.tokenizing import broadcast_library_encoder
from tests.llm import corpora


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def find_pair_positions(sequence: list[int]) -> dict[tuple[int, int], list[int]]:
    """Map each adjacent symbol pair to the positions of its non-overlapping occurrences."""
    positions_by_pair = {}
    for position, pair in enumerate(pairwise(sequence)):
        if positions_by_pair.setdefault(pair, [])[-1:] != [position - 1]:
            positions_by_pair[pair].append(position)
    return positions_by_pair


def reference_re_pair(sequence: list[int]) -> tuple[int, int]:
    """Run naive Re-Pair, replacing the most frequent pair each step, and return (rule count, sequence length)."""
    num_rules = 0
    while (
        len(
            positions := max(
                find_pair_positions(sequence).values(), key=len, default=[]
            )
        )
        >= MIN_RULE_USES
    ):
        num_rules, replaced = num_rules + 1, set(positions)
        sequence = [
            -num_rules if i in replaced else symbol
            for i, symbol in enumerate(sequence)
            if i - 1 not in replaced
        ]
    return num_rules, len(sequence)


def is_fully_compressed(grammar) -> bool:
    return all(
        len(positions) < MIN_RULE_USES
        for positions in find_pair_positions(grammar.sequence.tolist()).values()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 9)),
        max_size=20,
    ),
    st.data(),
)
def test_grammar_is_fully_compressed_and_decodes_any_range(phrases, data):
    ids = [symbol for phrase, repeats in phrases for symbol in phrase * repeats]
    grammar = compress(np.array(ids, "<u4") * 1000)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    decoded = grammar.decode(np.array([0, start]), np.array([len(ids), stop]))
    assert (decoded // 1000).tolist() == ids + ids[start:stop] and is_fully_compressed(
        grammar
    )


def test_nested_rules_store_expanded_lengths():
    grammar = compress(np.full(2_560, 7, "<u4"))
    assert grammar.lengths.tolist() == [2, 4, 8, 16, 32, 64, 128, 256, 512]
    assert (
        (len(grammar.rules), len(grammar.sequence))
        == reference_re_pair([7] * 2_560)
        == (9, 5)
    )


def test_grammar_size_is_close_to_reference_re_pair(tokenizer):
    ids = tokenizer.encode(
        corpora.generate_text(1, 1_500) + corpora.generate_text(2, 30) * 12
    ).ids
    grammar, (num_rules, num_symbols) = compress(
        np.array(ids, "<u4")
    ), reference_re_pair(ids)
    assert is_fully_compressed(grammar)
    assert len(grammar.sequence) + 4 * len(grammar.rules) == pytest.approx(
        num_symbols + 4 * num_rules, rel=0.02
    )


def test_repeated_sequence_compresses_to_near_single_copy_size():
    grammar = compress(np.tile(np.arange(700, dtype="<u4"), 1_000))
    assert len(grammar.rules) < 720 and len(grammar.sequence) < 40


@given(st.integers(8, 32), st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trips_with_minimal_size(bit_width, values):
    symbols = np.array([value % 2**bit_width for value in values], "<u4")
    packed = pack_symbols(symbols, bit_width)
    assert (
        len(packed) == -(-bit_width * len(symbols) // 8)
        and unpack_symbols(packed, bit_width).tolist() == symbols.tolist()
    )


def test_round_trip_query_returns_document_offsets_and_checksums(
    spark, tmp_path, tokenizer
):
    rows = list(
        enumerate([*corpora.EDGE_CASE_TEXTS, corpora.generate_text(5, 150_000)])
    )
    ids_per_doc = [
        np.array([*tokenizer.encode(text or "").ids, 2], "<u4") for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]
    result_df = queries.token_file_round_trip(
        spark, corpora.write_data_dir(tmp_path, rows[::-1])
    )
    assert sorted(result_df.collect()) == expected


def test_word_cache_is_correct_after_eviction():
    cache = WordCache(
        lambda words: pa.array([len(word) for word in words.to_pylist()], pa.int64()),
        capacity=3,
    )
    for words in (
        [b"a", b"bb", b"a"],
        [b"ccc", b"dddd", b"bb"],
        [b"dddd", b"a", b"eeeee"],
        [],
    ):
        assert cache(pa.array(words, pa.binary())).to_pylist() == list(map(len, words))


def test_chunked_encoding_matches_library_tokenizer(spark, tokenizer):
    encode = broadcast_library_encoder(spark, tokenizer_path(BYTE_TOKENIZER))()
    fragments = st.sampled_from(
        [*" \n\t.,'sté1<  \u0085\x1c語", "the", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def assert_encodings_match(texts):
        ids, offsets = encode(pa.array(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text).ids for text in texts
        ]

    assert_encodings_match()


def test_token_files_round_trip_all_documents_in_order(
    spark, small_dir, tmp_path, tokenizer, as_if_large
):
    rows = corpora.make_edge_case_rows() + [
        (doc_id + 100, text) for doc_id, text in corpora.read_document_rows(small_dir)
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        corpora.documents(spark, rows), path, tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 2], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()

    filtered_rows = sorted(
        read_token_files(spark, path, [6, 51, 250, 99]).collect(),
        key=lambda row: row.start,
    )
    assert filtered_rows == [row for row in actual if row.doc_id in (6, 51, 250)]
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "tokens").rglob("*.parquet")
    )
    assert stored_bytes < 0.85 * 2 * sum(row.n_tokens for row in actual)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        batches, "word_hashes", lambda words: np.full(len(words), 2**64 - 1, np.uint64)
    )
    cache = WordCache(lambda words: words)
    for words in ([b"a", b"b"], [b"b", b"c", b"a"]):
        assert cache(pa.array(words)).to_pylist() == words
