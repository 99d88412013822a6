"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import importlib
import random
import re
from collections import Counter
from itertools import pairwise
from math import log

import pytest
from pyspark.sql import functions as F

from tabgrove.llm import queries, secret_scan
from tabgrove.llm.corpus import read_documents
from tests.llm import corpora

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_TOKEN = "q7ZxK9vB2mWp4RjT8sLcY3nF"
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "Secret",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é🙂",
    "AKIA",
    "ABCDEF012345",
    HEX,
    HEX[:9],
    "\n",
    ".",
]


def find_pattern_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(read_documents(spark, small_dir))
    )


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(150)] + [
        "token=secret: abcdefghij",
        f"{HEX} " * 3_000,
    ]
    rows = corpora.make_edge_case_rows() + list(enumerate(texts, 100))
    report_df = queries.secret_report(spark, corpora.write_data_dir(tmp_path, rows))
    expected = Counter()
    for doc_id, text in rows:
        spans = find_pattern_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            tuple(spans),
        ] += 1
    actual = [
        (
            *row[:5],
            tuple(
                span
                for span in row.spans.split(",")
                if span and not span.startswith("random")
            ),
        )
        for row in report_df.collect()
    ]
    assert Counter(actual) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", corpora.get_physical_plan(report_df)
    )


def test_report_span_covers_assignment_and_scan_span_covers_value(
    spark, model, tmp_path
):
    rows = [(1, f'🙂 token = "{HEX}" secret=short')]
    [report_row] = queries.secret_report(
        spark, corpora.write_data_dir(tmp_path, rows)
    ).collect()
    assert (
        report_row.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    )
    [scan_row] = secret_scan.scan_secrets(
        corpora.documents(spark, rows), model
    ).collect()
    assert list(map(tuple, scan_row.spans)) == [("assign", 11, 43), ("hex", 11, 43)]


def test_log_ratio_matches_markov_chain_log_likelihood_ratio(spark):
    samples = [("abab", True), ("aab", False), ("a b", None), (None, True), ("", False)]
    model = secret_scan.fit_randomness_model(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    [[log_ratio]] = spark.range(1).select(model.log_ratio(F.lit("aba"))).collect()
    assert log_ratio == pytest.approx(
        log((3 / 69) / (2 / 69)) + log((2 / 68) / (1 / 67)), abs=1e-3
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    identifiers = [
        "getUserAccountSettings",
        "MAX_RETRY_ATTEMPTS_ALLOWED",
        "usr/share/doc/python3/README",
        "-" * 40,
    ]
    identifiers += [
        "internationalization_helper",
        "Donaudampfschifffahrtsgesellschaft",
        "release-notes-2024-edition",
    ]
    rows = [
        (doc_id, f"see {candidate} here")
        for doc_id, candidate in enumerate(keys + identifiers)
    ]
    flagged_ids = {
        row.doc_id
        for row in secret_scan.scan_secrets(
            corpora.documents(spark, rows), model
        ).collect()
        if row.spans
    }
    assert len(flagged_ids) >= 98 and max(flagged_ids) < len(keys)


def test_false_positive_rate_is_low_on_real_identifiers(spark, model):
    modules = "ssl socket os asyncio sqlite3 xml.dom urllib.request pyarrow pyspark.ml.feature".split()
    identifiers = {
        name
        for module in modules
        for name in dir(importlib.import_module(module))
        if len(name) >= 20
    }
    compound_names = [
        "XMLHttpRequestFactoryImpl",
        "x86_64-unknown-linux-gnu",
        "kubectl_config_view_json",
    ]
    scanned_df = secret_scan.scan_secrets(
        corpora.documents(spark, list(enumerate([*compound_names, *identifiers]))),
        model,
    )
    flagged_ids = [row.doc_id for row in scanned_df.collect() if row.spans]
    assert (
        len(identifiers) > 250
        and len(flagged_ids) <= 0.01 * len(identifiers)
        and min(flagged_ids, default=3) >= 3
    )


def test_model_spans_match_reference_scan(spark, model):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(3, 18))).decode() for _ in range(50)
    ]
    texts = [
        "".join(rng.choices([*keys, *["é🙂", " ", ".", "read_config_file"] * 25], k=12))
        for _ in range(200)
    ]

    def is_random(candidate: str) -> bool:
        return (
            sum(model.log_ratios[128 * ord(a) + ord(b)] for a, b in pairwise(candidate))
            > model.threshold
        )

    expected = [
        [
            m.span()
            for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text)
            if is_random(m[0])
        ]
        for text in texts
    ]
    actual = sorted(
        secret_scan.scan_secrets(
            corpora.documents(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert [[span[1:] for span in row.spans] for row in actual] == expected and sum(
        map(len, expected)
    ) > 50


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    secret_rows = [
        (100, f'é🙂 token = "{HEX}" and {HIGH_ENTROPY_TOKEN}'),
        (101, f"AKIA{'B' * 16}, password:{HEX}.x-{HEX} end"),
    ]
    docs_df = corpora.documents(spark, corpora.make_edge_case_rows()[:8] + secret_rows)
    redacted_df = secret_scan.redact_secrets(docs_df, model)
    expected_redacted = [
        (100, 'é🙂 token = "<SECRET>" and <SECRET>'),
        (101, "<SECRET>, password:<SECRET> end"),
    ]
    assert redacted_df.columns == docs_df.columns
    assert (
        sorted(map(tuple, redacted_df.select("doc_id", "text").collect()))
        == corpora.make_edge_case_rows()[:8] + expected_redacted
    )
