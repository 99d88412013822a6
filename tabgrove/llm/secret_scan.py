"""Detect and redact secrets using only built-in Spark functions.

Three regexes detect known secret formats. Any other long run of key characters is flagged if it is
much more likely under a character-level Markov model of random strings than one of ordinary identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.corpus import sample_by_key_hash, select_id_and_text, sanitize_text
from tabgrove.runtime import cached

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Patterns for a credential assignment, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{32,}"

_KEY_CHARACTERS = "A-Za-z0-9+/_=-"
_ALPHABET_SIZE = 67
_ASCII_SIZE = 128

# Words that are common in source code, regardless of the document's natural language.
_CODE_WORDS = """
    abstract access adapter add application array async auth backup base batch binary block body buffer build byte
    cache callback channel check class client close code column command common component config connection content
    context controller copy core count create current data database debug default delete device directory document
    element enable engine error event exception exec export extension factory field file filter find first flag
    format frame function get global group handler hash header host http image index info init input instance
    interface item java job json key layout length level library limit line list load local lock log main manager
    map max memory message method model module name network next node number object open option output package
    page parse path plugin policy pool port process project property provider proxy public query queue range read
    remove request resource response result row runtime schema script search server service session set size
    socket source stack start state status storage stream string style support sync system table target task
    template test text thread timeout type update user util value version view widget window worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Two first-order character Markov models, stored as log-likelihood ratios.

    `log_ratios[128 * a + b]` is ln P(b after a | random) - ln P(b after a | ordinary). A run of at
    least `min_length` key characters is a secret if its log ratios sum to more than `threshold`.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    threshold: float = 12.0

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio (random vs. ordinary) of an ASCII string, in nats."""
        lookup = F.split(
            F.lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return F.aggregate(
            _bigram_indices(candidate),
            F.lit(0.0),
            lambda acc, bigram: acc + F.get(lookup, bigram),
        )


def fit_randomness_model(
    samples: DataFrame, false_positive_rate: float = 0.001
) -> RandomnessModel:
    """Fit the model on a DataFrame with a string column `sample` and a boolean label `is_random`.

    One fifth of the ordinary samples that are long enough to be scanned are held out, and the
    threshold is raised until the fraction of them exceeding it is at most `false_positive_rate`.

    Nulls and characters outside the key alphabet are ignored. With no samples, the two models are
    identical and nothing is flagged as random. At most 2 * 67 * 67 counts are collected to the driver.
    """
    sample = F.regexp_replace("sample", f"[^{_KEY_CHARACTERS}]", "")
    is_holdout_eligible = ~F.col("is_random") & (
        F.length(sample) >= RandomnessModel.min_length
    )
    held_out = is_holdout_eligible & (F.pmod(F.xxhash64(sample), F.lit(5)) == 0)
    with cached(
        samples.select(
            "is_random", sample.alias("sample"), held_out.alias("held_out")
        ).dropna()
    ) as labelled:
        model = _fit_markov_models(labelled.where(~F.col("held_out")))
        ratios = labelled.where("held_out").select(
            model.log_ratio(F.col("sample")).alias("ratio")
        )
        [calibrated_threshold] = ratios.agg(
            F.percentile_approx("ratio", 1 - false_positive_rate, 100_000)
        ).first()
    return replace(model, threshold=max(model.threshold, calibrated_threshold or 0.0))


def _fit_markov_models(samples: DataFrame) -> RandomnessModel:
    bigrams = samples.select("is_random", F.explode(_bigram_indices(F.col("sample"))))
    counts = {
        (is_random, bigram): n
        for is_random, bigram, n in bigrams.groupBy(*bigrams.columns).count().collect()
    }

    def log_probabilities(is_random: bool) -> list[float]:
        rows = [
            [
                counts.get((is_random, _ASCII_SIZE * a + b), 0)
                for b in range(_ASCII_SIZE)
            ]
            for a in range(_ASCII_SIZE)
        ]
        return [
            log((n + 1) / (total + _ALPHABET_SIZE))
            for row in rows
            for total in [sum(row)]
            for n in row
        ]

    return RandomnessModel(
        tuple(
            r - o
            for r, o in zip(
                log_probabilities(True), log_probabilities(False), strict=True
            )
        )
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 2_000, samples_per_document: int = 48
) -> DataFrame:
    """Generate synthetic training data for `fit_randomness_model` in the corpus's languages when no labels exist.

    Deterministically samples `max_documents` documents and generates `samples_per_document` examples per
    class from each. Ordinary examples are identifiers built from words anywhere in the text, common
    source code words, acronyms and numbers. Random examples are hash digests in common encodings.
    """
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,30}\b"), 0)
    seeds = F.transform(
        F.sequence(F.lit(1), F.lit(samples_per_document)),
        lambda i: F.xxhash64("draw", i),
    )

    def generate_parts(doc_words: Column) -> Column:
        return F.transform(
            seeds,
            lambda seed: F.struct(
                seed.alias("draw"),
                _random_identifier_parts(doc_words, seed).alias("parts"),
            ),
        )

    sampled_docs = sample_by_key_hash(
        select_id_and_text(documents), ["doc_id", "text"], max_documents
    )
    parts, seed = F.col("parts"), F.col("draw")
    capitalised = F.transform(
        parts,
        lambda part: F.concat(
            F.upper(F.left(part, F.lit(1))), F.substr(part, F.lit(2))
        ),
    )
    identifiers = F.array(
        F.concat_ws("", capitalised),
        F.concat_ws("", F.get(parts, 0), F.slice(capitalised, 2, F.size(parts))),
        *(F.concat_ws(separator, parts) for separator in ("", "_", "-", "/")),
        F.upper(F.concat_ws("_", parts)),
        F.repeat(_random_choice(F.lit(list("-=_+/0xX")), F.xxhash64(seed)), 8),
    )
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(32))
    keys = F.array(
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base64),
        F.lower(base64),
        F.left(digest, F.lit(32)),
    )
    labelled = [
        F.struct(
            _random_choice(options, seed).alias("sample"),
            F.lit(is_random).alias("is_random"),
        )
        for options, is_random in ((identifiers, False), (keys, True))
    ]
    return sampled_docs.select(F.inline(_evaluate_once(words, generate_parts))).select(
        F.inline(F.array(*labelled))
    )


def _random_identifier_parts(words: Column, seed: Column) -> Column:
    """Generate two to six parts for a synthetic identifier."""
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")

    def generate_part(index: Column) -> Column:
        part_seed = F.xxhash64(seed, index)
        code_word = _random_choice(code_words, part_seed)
        letters = F.concat(
            *(
                F.char(F.pmod(F.shiftright(part_seed, 8 * i), F.lit(26)) + ord("a"))
                for i in range(3)
            )
        )
        digits = F.pmod(
            part_seed,
            _random_choice(F.lit([10, 100, 10_000]), F.shiftright(part_seed, 32)),
        ).cast("string")
        kind = F.pmod(F.xxhash64(part_seed), F.lit(16))
        return (
            F.when(kind < 7, code_word)
            .when(kind < 12, F.coalesce(_random_choice(words, part_seed), code_word))
            .when(kind == 12, letters)
            .when(kind == 13, F.upper(letters))
            .when(kind == 14, digits)
            .otherwise(F.concat(F.left(letters, F.lit(1)), digits))
        )

    return F.transform(
        F.sequence(F.lit(0), F.pmod(F.shiftright(seed, 16), F.lit(5)) + 1),
        generate_part,
    )


def _random_choice(options: Column, seed: Column) -> Column:
    return F.get(
        options, F.pmod(seed, F.greatest(F.size(options), F.lit(1))).cast("int")
    )


def find_secret_spans(
    text: Column, model: RandomnessModel, with_names: bool = False
) -> Column:
    """Return a text's secrets as an array of (`kind`, `start`, `end`), sorted by start, then in `SECRET_KINDS` order.

    An `assign` span covers the assigned value, or the whole assignment including the name if `with_names` is set.
    Spans of the same kind never overlap, but spans of different kinds may. A `random` span is dropped if
    a regex-matched span has the same start and covers it.
    """
    candidate_pattern = (
        f"(?<![{_KEY_CHARACTERS}])[{_KEY_CHARACTERS}]{{{model.min_length},}}"
    )
    pattern_spans = F.concat(
        _find_pattern_spans(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            2,
            lambda value: F.length(value) >= _MIN_ASSIGNED_LENGTH,
            with_names,
        ),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", _HEX_PATTERN),
    )
    model_spans = _find_pattern_spans(
        text,
        "random",
        candidate_pattern,
        wanted=lambda value: model.log_ratio(value) > model.threshold,
    )
    kind_names = F.array(*map(F.lit, SECRET_KINDS))

    def deduplicate_and_label(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_covered = (F.get(spans, i - 1).start == span.start) & (
                F.get(spans, i - 1).end >= span.end
            )
            return (span.rank < len(PATTERN_KINDS)) | ~F.coalesce(
                is_covered, F.lit(False)
            )

        return F.transform(
            F.filter(spans, should_keep),
            lambda span: F.struct(
                F.get(kind_names, span.rank).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    return _evaluate_once(
        F.sort_array(F.concat(pattern_spans, model_spans)), deduplicate_and_label
    )


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, with_names: bool = False
) -> DataFrame:
    """Return `doc_id` and `spans` for every row, including rows with null or duplicate ids. Does not shuffle.

    Null or empty texts have no spans, and long texts are never truncated. Other columns are ignored,
    and an empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    return texts.select(
        "doc_id", find_secret_spans(F.col("text"), model, with_names).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in `text` with `marker`, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """

    def redact(text: Column) -> Column:
        return _evaluate_once(
            find_secret_spans(text, model),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, spans, marker)
            ).otherwise(F.col("text")),
        )

    return documents.withColumn("text", _evaluate_once(sanitize_text(), redact))


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    wanted: Callable[[Column], Column] = lambda _: F.lit(True),
    whole_match: bool = False,
) -> Column:
    """Return (start, kind rank, end) for each captured value that satisfies the `wanted` predicate.

    With `whole_match`, the span covers the full match. The captured group must end where the match ends.
    Spark has no built-in that returns all match positions, so they are computed as the cumulative sum
    of the lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        strides = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = _prefix_scan(
            F.slice(strides, 1, F.size(values)), lambda acc, stride: acc + stride
        )
        lengths = F.zip_with(
            values,
            matches,
            lambda value, match: F.when(
                wanted(value), F.length(match if whole_match else value)
            ),
        )
        rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
        spans = F.zip_with(
            lengths,
            ends,
            lambda length, end: F.when(
                length.isNotNull(),
                F.struct((end - length).alias("start"), rank, end.alias("end")),
            ),
        )
        empty_spans = F.array().cast("array<struct<start: int, rank: int, end: int>>")
        return F.when(
            F.exists(values, wanted), F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(empty_spans)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), group), build_spans
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span, or run of overlapping spans, with `marker`.

    Slicing a character array keeps the cost linear; each `substring` call would rescan from the start.
    """

    def join_segments(characters: Column, ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            gap = F.array_join(
                F.slice(characters, prev_end + 1, span.start - prev_end), ""
            )
            return F.when(span.start >= prev_end, F.concat(gap, F.lit(marker)))

        suffix = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(
        F.transform(spans, lambda span: span.end), F.greatest
    )
    return _evaluate_once(
        F.split(text, ""),
        lambda characters: _evaluate_once(
            running_max_ends, lambda ends: join_segments(characters, ends)
        ),
    )


def _bigram_indices(string: Column) -> Column:
    """Return the index 128 * a + b for each character bigram (a, b) in an ASCII string."""
    return _evaluate_once(
        F.transform(F.split(string, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: _ASCII_SIZE * F.get(codes, i) + code,
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty array of non-negative numbers in log2(n) passes (Hillis-Steele)."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: combine(
                F.coalesce(F.get(totals, i - stride), F.lit(0)), total
            ),
        )

    return _evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however many times `func` references it."""
    return F.get(F.transform(F.array(value), lambda computed: func(computed)), 0)
