"""Tag toxic spans with a conditional random field (CRF), and score documents by its marginals.

The CRF trains on word-level tags, which are derived from document-level labels: a word in a toxic
document is tagged if the word, or one of its prefixes, occurs almost only in toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    WordBatch,
    flatten_text_bytes,
    split_words,
    list_array,
    map_batches,
    offsets_to_segment_ids,
    release_task_memory,
    split_batches,
    segment_sums,
)
from tabgrove.llm.corpus import sample_by_key_hash, select_id_and_text, sanitize_text
from tabgrove.llm.crf import (
    CrfTagger,
    TokenizedTexts,
    is_span_continuation,
    fit_tagger,
    extract_word_features,
)
from tabgrove.llm.shingles import hash_shingles

TOXICITY_THRESHOLD = 0.7

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TRAINING_BATCH_BYTES = 2**20
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio (in nats) for a toxic feature.
# Occurrences are capped per document so that a single text cannot get a feature selected.
_MIN_ENRICHMENT = 15.0
_MIN_EVIDENCE = 12.0
_MAX_OCCURRENCES = 3
# Under the prior, 1.5 expected toxic words give a score of about 0.5, regardless of text length.
_PRIOR_CALIBRATION = np.array([-1.5, 3.0, 0.0])
_TYPICAL_WORDS = 300
# Noise floor: every word has a tiny marginal, and summing these would make any long enough text toxic.
_NOISE = 0.01
_MODEL_SCHEMA = "features array<string>, weights array<double>, bias double, stickiness double, calibration array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with logistic calibration on a text's expected toxic word count and length."""

    tagger: CrfTagger
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity score and its spans of words with a marginal above 0.5."""
        words, tokenized = _read(texts)
        marginals = self.tagger.marginals(tokenized)
        scores = _sigmoid(
            _calibration_features(marginals, words.offsets) @ self.calibration
        )
        return scores, _extract_toxic_spans(texts, words, marginals)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 24 * 2**20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that `labels` (`doc_id`, `toxic`) marks as 0 or 1.

    The model is fitted on an executor, on a deterministic sample of at most `max_documents` whole
    texts and `max_bytes` in total. A third of the sample is toxic if enough examples exist. Texts
    larger than `max_bytes // 16` are skipped, and near-duplicates within the sample count once.
    Other label values and null ids are ignored, and a document with both labels is treated as toxic.
    Without toxic examples, the model tags nothing.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).alias("toxic")
    )
    quotas = {True: max_documents // 3, False: max_documents - max_documents // 3}
    toxic, clean = (
        sample_by_key_hash(doc_labels.where(F.col("toxic") == label), ["doc_id"], n)
        for label, n in quotas.items()
    )
    examples = select_id_and_text(documents).join(
        F.broadcast(toxic.union(clean).drop("draw")), "doc_id"
    )
    # Store the sampling hash in a column so that it is not recomputed for every sort comparison.
    examples = examples.withColumn("draw", F.xxhash64("text", "doc_id"))
    # Apply the limits to the sizes alone, to avoid shuffling texts that would then be discarded.
    sizes = examples.groupBy("draw").agg(F.max(F.octet_length("text")).alias("size"))
    sizes = (
        sizes.where(F.col("size") <= max_bytes // 16)
        .orderBy("draw")
        .limit(max_documents)
    )
    selected = sizes.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("draw"))
    ).where(F.col("bytes") <= max_bytes)
    sample = (
        examples.join(F.broadcast(selected), "draw", "semi")
        .select("draw", "text", "toxic")
        .distinct()
    )
    model_rows = map_batches(
        sample.repartition(1), _fit_partition, _MODEL_SCHEMA
    ).collect()
    if not model_rows:
        return _fit(
            pa.table(
                {"text": pa.array([], pa.string()), "toxic": pa.array([], pa.bool_())}
            )
        )
    [(features, weights, bias, stickiness, calibration)] = model_rows
    tagger = CrfTagger(
        pa.array(features, pa.string()), np.array(weights), bias, stickiness
    )
    return ToxicityModel(tagger, np.array(calibration))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `spans` (`start`, `end`, `probability`) for each row.

    The result depends only on the text. Null or empty texts get no spans and a low score. Null and
    duplicate ids pass through. Texts are never truncated, and empty input returns no rows. No shuffle.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores, spans = model.assess(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
            )

    schema = "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"
    return map_batches(select_id_and_text(documents), score_batches, schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns. No shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.select(["row"]).filter(
                model.assess(batch["text"])[0] < threshold
            )

    rows = documents.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    return map_batches(rows, filter_batches, rows.select("row").schema).select("row.*")


def _read(texts: pa.Array) -> tuple[WordBatch, TokenizedTexts]:
    words = split_words(texts, _SEPARATORS)
    encoded = words.values.dictionary_encode()
    return words, TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets
    )


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fitted model as one row, or nothing for an empty partition. Texts never reach the driver."""
    if buffered := list(batches):
        model = _fit(
            _deduplicate_examples(
                pa.Table.from_batches(buffered).sort_by("draw").combine_chunks()
            )
        )
        buffered.clear()
        release_task_memory()
        yield pa.record_batch(
            {
                "features": list_array(
                    model.tagger.features, np.array([0, len(model.tagger.features)])
                ),
                "weights": [model.tagger.weights],
                "bias": [model.tagger.bias],
                "stickiness": [model.tagger.stickiness],
                "calibration": [model.calibration],
            }
        )


def _deduplicate_examples(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates per label by min or max shingle hash, so copies cannot skew feature selection."""
    seen, is_new = set(), []
    for batch in split_batches(sample.to_batches(), _TRAINING_BATCH_BYTES):
        hashes, offsets = hash_shingles(batch["text"], 4)
        for shingles, toxic in zip(
            np.split(hashes, offsets[1:-1]), batch["toxic"].to_pylist(), strict=True
        ):
            fingerprints = {
                (toxic, int(shingles.min(initial=2**64 - 1))),
                (toxic, int(shingles.max(initial=0))),
            }
            is_new.append(seen.isdisjoint(fingerprints))
            seen |= fingerprints
    return sample.filter(pa.array(is_new, pa.bool_())).combine_chunks()


def _fit(sample: pa.Table) -> ToxicityModel:
    batches = list(split_batches(sample.to_batches(), _TRAINING_BATCH_BYTES))
    texts = [_read(batch["text"])[1] for batch in batches]
    labels = [batch["toxic"].to_numpy(zero_copy_only=False) for batch in batches]
    toxic_features = _select_toxic_features(texts, labels)
    tagged = []
    for tokenized, toxic in zip(texts, labels, strict=True):
        has_toxic_feature = np.any(
            [
                pc.is_in(column, toxic_features)
                for column in extract_word_features(tokenized.words)
            ],
            axis=0,
        ).astype(np.bool_)
        tagged.append(
            (
                tokenized,
                has_toxic_feature[tokenized.numbers]
                & toxic[offsets_to_segment_ids(tokenized.offsets)],
            )
        )
    tagger = fit_tagger(tagged)
    calibration_inputs = [
        _calibration_features(tagger.marginals(tokenized), tokenized.offsets)
        for tokenized in texts
    ]
    return ToxicityModel(
        tagger,
        _calibrate(
            np.concatenate([np.empty((0, 3)), *calibration_inputs]),
            np.concatenate([[], *labels]),
        ),
    )


def _select_toxic_features(
    texts: list[TokenizedTexts], labels: list[np.ndarray]
) -> pa.Array:
    """Return the word features that are significantly overrepresented in toxic documents.

    Most features occur only once, so only those that repeat in toxic documents are counted in clean ones.
    """
    count_tables = [
        pa.table(
            {"feature": pa.array([], pa.string()), "n": pa.array([], pa.float64())}
        )
    ]
    totals = np.ones(2)
    for tokenized, toxic in zip(texts, labels, strict=True):
        count_tables += _count_features(tokenized, toxic)
        count_tables = [
            pa.concat_tables(count_tables)
            .group_by("feature", use_threads=False)
            .aggregate([("n", "sum")])
        ]
        count_tables = [count_tables[0].rename_columns({"n_sum": "n"})]
        totals += np.bincount(
            toxic[_distinct_text_word_pairs(tokenized)[0]], minlength=2
        )
    repeated = count_tables[0].filter(pc.field("n") > 1)
    features = repeated["feature"].combine_chunks()
    counts = np.zeros((len(repeated) + 1, 2))
    counts[:-1, 1] = repeated["n"].to_numpy()
    for tokenized, toxic in zip(texts, labels, strict=True):
        clean_counts = pa.concat_tables(_count_features(tokenized, ~toxic))
        np.add.at(
            counts[:, 0],
            pc.index_in(clean_counts["feature"], features).fill_null(-1).to_numpy(),
            clean_counts["n"].to_numpy(),
        )
    counts = counts[:-1]
    expected = counts.sum(axis=1, keepdims=True) * totals / totals.sum()
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=1
    )
    is_enriched = (
        counts[:, 1] / totals[1] >= _MIN_ENRICHMENT * (counts[:, 0] + 0.5) / totals[0]
    )
    return features.filter(is_enriched & (log_likelihood_ratio >= _MIN_EVIDENCE))


def _distinct_text_word_pairs(
    tokenized: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ids and word ids of all distinct (text, word) pairs."""
    pairs = np.sort(offsets_to_segment_ids(tokenized.offsets) << 32 | tokenized.numbers)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def _count_features(tokenized: TokenizedTexts, text_mask: np.ndarray) -> list[pa.Table]:
    """Count distinct words per `feature` in the selected texts, capped per text. Return a table per feature column."""
    text_ids, word_ids = _distinct_text_word_pairs(tokenized)
    text_ids, word_ids, count_tables = (
        text_ids[text_mask[text_ids]],
        word_ids[text_mask[text_ids]],
        [],
    )
    for column in extract_word_features(tokenized.words):
        encoded = column.dictionary_encode(null_encoding="encode")
        pairs, counts = np.unique(
            text_ids << 32 | encoded.indices.to_numpy()[word_ids], return_counts=True
        )
        counts = np.bincount(
            pairs % 2**32, np.minimum(counts, _MAX_OCCURRENCES), len(encoded.dictionary)
        )
        count_tables.append(
            pa.table({"feature": encoded.dictionary, "n": counts.astype(np.float64)})
            .filter(counts > 0)
            .drop_null()
        )
    return count_tables


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intercept, log expected toxic word count and log relative length for each text."""
    expected = segment_sums(marginals * (marginals > _NOISE), offsets)
    lengths = np.diff(offsets)
    return np.stack(
        [
            np.ones(len(lengths)),
            np.log(expected + 0.15),
            np.log1p(lengths / _TYPICAL_WORDS),
        ],
        axis=1,
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, steps: int = 500
) -> np.ndarray:
    """Fit a logistic regression with a unit-variance normal prior. A fixed Hessian bound ensures monotonic ascent."""
    weights = _PRIOR_CALIBRATION.copy()
    inverse_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    for _ in range(steps):
        weights += inverse_hessian_bound @ (
            features.T @ (labels - _sigmoid(features @ weights))
            + _PRIOR_CALIBRATION
            - weights
        )
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _extract_toxic_spans(
    texts: pa.Array, words: WordBatch, marginals: np.ndarray
) -> pa.ListArray:
    """Return spans of consecutive tagged words as code point offsets, each with its maximum marginal."""
    tags = marginals > 0.5
    is_continuation = np.append(is_span_continuation(tags, words.offsets), False)
    first_words = np.flatnonzero(tags & ~is_continuation[:-1])
    last_words = np.flatnonzero(tags & ~is_continuation[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    data, text_starts = flatten_text_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    origin, starts, ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            text_starts[offsets_to_segment_ids(offsets)],
            words.starts[first_words],
            words.ends[last_words],
        )
    )
    columns = [
        starts - origin,
        ends - origin,
        np.maximum.reduceat(marginals, first_words),
    ]
    return list_array(
        pa.StructArray.from_arrays(columns, ["start", "end", "probability"]), offsets
    )
