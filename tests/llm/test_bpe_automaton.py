import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tabgrove.llm.bpe_automaton import (
    TokenAutomaton,
    decode_documents,
    encode_documents,
)
from tabgrove.llm.corpus import tokenizer_path
from tabgrove.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm import corpora


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    ids, offsets = TokenAutomaton({"vocab": vocabulary, "merges": merges}).encode(words)
    reference_bpe = BPE(vocabulary, merges)
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        [t.id for t in reference_bpe.tokenize(w)] for w in words
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton(
            {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "merges": [("aa", "a"), ("a", "a")]}
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, small_dir, name):
    path = tokenizer_path(name)
    rows = corpora.make_edge_case_rows() + corpora.read_document_rows(small_dir)
    tokenizer = Tokenizer.from_file(path)
    actual = decode_documents(
        encode_documents(corpora.documents(spark, rows), path), path
    ).collect()
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        expected
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, [0, None, 10**6, -4, 1]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    decoded_df = decode_documents(encoded_df, tokenizer_path(WORD_TOKENIZER))
    assert [row.text for row in sorted(decoded_df.collect())] == ['! "', "", ""]


def test_round_trip_query_hashes_match_reference_tokenizer(spark, tmp_path):
    rows = [*corpora.make_edge_case_rows(), (60, corpora.generate_text(5, 150_000))]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        ] += 1
    assert (
        Counter(
            map(
                tuple,
                bpe_round_trip(spark, corpora.write_data_dir(tmp_path, rows)).collect(),
            )
        )
        == expected
    )
