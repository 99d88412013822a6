import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabgrove.llm import fingerprints
from tabgrove.llm.shingles import hash_shingles
from tests.llm import corpora


def test_fingerprint_contains_all_shingle_hashes_below_threshold(spark):
    rows = corpora.make_edge_case_rows() + [(60, corpora.generate_text(5, 900))]

    def expected_fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = {
            b" ".join(words[i : i + 5]).decode()
            for i in range(max(len(words) - 4, 1))
            if words
        }
        hashes, _ = hash_shingles(pa.array(list(shingles), pa.string()), 5)
        fallback_markers = [value // 2 - 2**63 for value in sorted(hashes.tolist())[:1]]
        return (
            sorted(value for value in hashes.tolist() if value < 2**62)
            or fallback_markers
        )

    actual = fingerprints.fingerprint_documents(
        corpora.documents(spark, rows), scale=4
    ).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((doc_id, expected_fingerprint(text))) for doc_id, text in rows
    )


def test_estimates_are_accurate_for_unequal_lengths_and_merged_fingerprints(spark):
    shared_text = corpora.generate_text(1, 600)
    unshared_text = corpora.generate_text(2, 600)
    filler_text = corpora.generate_text(3, 60_000)
    texts = [
        f"{shared_text} {unshared_text}",
        f"{filler_text} {shared_text}",
        unshared_text,
        None,
    ]
    short_fp, long_fp, unshared_fp, empty_fp = (
        fingerprints.fingerprint(F.col(name)) for name in "abcd"
    )
    [row] = (
        spark.createDataFrame([texts], "a string, b string, c string, d string")
        .select(
            fingerprints.estimate_containment(short_fp, long_fp),
            fingerprints.estimate_jaccard(short_fp, long_fp),
            fingerprints.estimate_containment(
                short_fp, fingerprints.merge_fingerprints(long_fp, unshared_fp)
            ),
            fingerprints.estimate_containment(empty_fp, long_fp),
            fingerprints.estimate_jaccard(empty_fp, empty_fp),
        )
        .collect()
    )
    assert row[:3] == (
        pytest.approx(0.5, abs=0.12),
        pytest.approx(0.01, abs=0.004),
        pytest.approx(1, abs=0.03),
    )
    assert row[3:] == (None, 1.0)


def test_short_texts_match_only_identical_texts_and_do_not_affect_merge_with_long_text(
    spark,
):
    df = spark.createDataFrame(
        [("good morning", "good night", corpora.generate_text(1, 90_000))],
        ["a", "b", "c"],
    )
    short_fp, other_short_fp, long_fp = (
        fingerprints.fingerprint(F.col(name), scale=10_000) for name in "abc"
    )
    [row] = df.select(
        fingerprints.estimate_jaccard(short_fp, other_short_fp),
        fingerprints.estimate_jaccard(short_fp, short_fp),
        fingerprints.estimate_containment(short_fp, short_fp),
        fingerprints.merge_fingerprints(short_fp, long_fp) == long_fp,
        fingerprints.merge_fingerprints(short_fp, other_short_fp)
        == F.least(short_fp, other_short_fp),
    ).collect()
    assert row == (0, 1, None, True, True)
