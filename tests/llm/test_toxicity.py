"""The insults in this file are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tabgrove.llm import queries
from tabgrove.llm.corpus import read_labels
from tabgrove.llm.crf import TokenizedTexts, fit_tagger, forward_backward
from tabgrove.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm import corpora


@pytest.fixture(scope="module")
def model(spark):
    def make_text(seed):
        words = corpora.generate_text(seed, 60).split()
        for position in random.Random(seed).sample(range(60), 3 * (seed % 4 == 0)):
            words[position] = random.Random(seed + position).choice(
                ["zorkish", "blurg", "zorkoid"]
            )
        return " ".join(words)

    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (999, 1),
    ]
    docs_df = corpora.documents(
        spark,
        [(seed, make_text(seed)) for seed in range(200)] + [(3, None), (None, "x")],
    )
    return fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_forward_backward_marginals_match_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 18)
    offsets = np.array([0, 1, 1, 10, 18])
    transition_weight = 1.7
    unary_marginals, pairwise_marginals = forward_backward(
        scores, offsets, transition_weight
    )
    for start, stop in ((0, 1), (1, 10), (10, 18)):
        tags = np.array(list(product((0, 1), repeat=stop - start)))
        adjacent_positives = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ scores[start:stop]
            + transition_weight * adjacent_positives.sum(axis=1)
        )
        assert unary_marginals[start:stop] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[start:stop] == pytest.approx(
            [0, *(weights @ adjacent_positives / weights.sum())]
        )


def test_fit_tagger_matches_adagrad_with_brute_force_gradient():
    word_ids = np.array([0, 1, 1, 2, 0, 1])
    tags = np.array([1, 1, 0, 0, 1, 1])

    def count_features(tag_sequence):
        """Count positive tags for word 0, for word 1 and overall, then adjacent pairs of positive tags."""
        return [
            tag_sequence @ (word_ids == 0),
            tag_sequence @ (word_ids == 1),
            tag_sequence.sum(),
            tag_sequence[1:] @ tag_sequence[:-1],
        ]

    feature_counts = np.array(
        [
            count_features(np.array(tag_sequence))
            for tag_sequence in product((0, 1), repeat=len(tags))
        ]
    )
    weights = np.array([0.0, 0.0, -9.0, 0.0])
    squared_grad_sum = np.ones(4)
    for _ in range(12):
        unnormalized_probs = np.exp(feature_counts @ weights)
        gradient = (
            count_features(tags)
            - unnormalized_probs @ feature_counts / unnormalized_probs.sum()
        )
        squared_grad_sum += gradient**2
        weights += gradient / np.sqrt(squared_grad_sum)
    tagger = fit_tagger(
        [
            (
                TokenizedTexts(pa.array(["a", "b", "c"]), word_ids, np.array([0, 6])),
                tags == 1,
            )
        ],
        steps=12,
    )
    assert [*tagger.weights, tagger.bias, tagger.stickiness] == pytest.approx(weights)


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "é🙂 deljo “Blurg” zorkish, kalu mino zorkoid"
    [row] = score_toxicity(corpora.documents(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "“Blurg” zorkish",
        "zorkoid",
    ]
    assert row.score > 0.9


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark, model):
    docs_df = corpora.documents(
        spark, corpora.make_edge_case_rows() + [(77, "blurg tu blurg ve zorkish")]
    )
    assert all(
        0 <= row.score < 0.1 or row.doc_id == 77
        for row in score_toxicity(docs_df, model).collect()
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(map(repr, filtered_df.collect())) == sorted(
        repr(row) for row in docs_df.collect() if row.doc_id != 77
    )


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, medium_dir):
    scores_pdf = (
        queries.toxicity_scores(spark, medium_dir)
        .join(read_labels(spark, medium_dir), "doc_id")
        .toPandas()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    positive_rates = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    rows = corpora.read_document_rows(small_dir)
    labels = (
        read_labels(spark, small_dir)
        .select("doc_id", "toxic", queries.is_held_out())
        .collect()
    )
    flipped_dir = corpora.write_data_dir(
        tmp_path,
        rows,
        [(doc_id, toxic ^ held_out) for doc_id, toxic, held_out in labels],
    )
    before, after = (
        sorted(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (small_dir, flipped_dir)
    )
    assert before == after


def test_training_does_not_collect_text_to_driver(spark, monkeypatch):
    rows = [
        (
            seed,
            corpora.generate_text(seed, 40)
            + " blurg zorkish zorkoid" * (seed % 4 == 0),
        )
        for seed in range(120)
    ]
    docs_df = corpora.documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 4 == 0)) for seed in range(120)], "doc_id long, toxic int"
    )
    collected_columns = []
    for method_name in ("collect", "toArrow"):
        original = getattr(type(docs_df), method_name)
        monkeypatch.setattr(
            type(docs_df),
            method_name,
            lambda df, original=original: collected_columns.extend(df.columns)
            or original(df),
        )
    fitted_model = fit_toxicity_model(docs_df, labels_df)
    assert "text" not in collected_columns
    assert sorted(
        row.doc_id for row in drop_toxic(docs_df, fitted_model).collect()
    ) == [n for n in range(120) if n % 4]
