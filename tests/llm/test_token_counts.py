import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tabgrove.llm.corpus import tokenizer_path
from tabgrove.llm.queries import PIECE_MODEL, unigram_token_counts
from tabgrove.llm.token_counts import UnigramCounter, count_tokens, read_piece_scores
from tests.llm import corpora


def test_segmentation_prefers_highest_score_then_fewest_tokens_with_byte_fallback():
    counter = UnigramCounter(
        {"a": -1, "b": -1, "c": -1, "ab": -2, "bc": -5, "abca": -3}
    )
    words = [b"abca", b"ab", b"bc", b"abc", b"abcab", "aé".encode()]
    assert counter(pa.array(words)).to_pylist() == [1, 1, 2, 2, 2, 3]


def test_token_counts_match_reference_viterbi(spark, small_dir):
    scores = read_piece_scores(tokenizer_path(PIECE_MODEL))
    fallback_scores = {bytes([byte]): min(scores.values()) - 10 for byte in range(256)}
    costs = {
        piece: round(-score * 1024)
        for piece, score in (
            fallback_scores | {p.encode(): s for p, s in scores.items()}
        ).items()
    }

    def count_viterbi_tokens(pretoken):
        best = [(0, 0)]
        for end in range(1, len(pretoken) + 1):
            starts = [
                start
                for start in range(max(end - 48, 0), end)
                if pretoken[start:end] in costs
            ]
            best.append(
                min(
                    (best[start][0] + costs[pretoken[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        return best[-1][1]

    rows = corpora.make_edge_case_rows() + corpora.read_document_rows(small_dir)[:25]
    pretokens = [
        re.findall(rb" +[^ ]*", f" {text}".encode()) if text else [] for _, text in rows
    ]
    expected = [
        (doc_id, len(words), sum(map(count_viterbi_tokens, words)))
        for (doc_id, _), words in zip(rows, pretokens)
    ]
    assert Counter(
        map(tuple, count_tokens(corpora.documents(spark, rows), scores).collect())
    ) == Counter(expected)


def test_total_token_count_is_close_to_sentencepiece(spark, small_dir):
    reference_ids = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    ).encode([text for _, text in corpora.read_document_rows(small_dir)])
    total_tokens = sum(
        row.n_tokens for row in unigram_token_counts(spark, small_dir).collect()
    )
    assert total_tokens == pytest.approx(sum(map(len, reference_ids)), rel=0.03)
