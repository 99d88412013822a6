"""Queries that run each operator with production settings on all documents in a data directory.

Large outputs are replaced with hashes so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.llm import (
    bpe_automaton,
    exact_dedup,
    filter_audit,
    lexical_search,
    near_dedup,
    packing,
    secret_scan,
    sentence_pieces,
    sharding,
    token_counts,
    toxicity,
)
from tabgrove.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_path,
    sanitize_text,
)
from tabgrove.llm.token_files import read_token_files, write_token_files
from tabgrove.runtime import new_work_dir, materialize_to_parquet
from tabgrove.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FILE_END_ID = 2
PACKING_END_ID = 1
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash of the regex-matched spans."""
    documents = read_documents(spark, sf_dir)
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(documents, model, with_names=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate exactly and return each document's retained id, duplicate group size and text hash."""
    dedup_results = exact_dedup.deduplicate_files(
        spark, table_path(sf_dir, "documents")
    ).verdicts()
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(
        read_documents(spark, sf_dir), path, tokenizer_path(BYTE_TOKENIZER), FILE_END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with the BPE automaton; return hashes of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    encoded = bpe_automaton.encode_documents(
        read_documents(spark, sf_dir), tokenizer_file
    )
    return bpe_automaton.decode_documents(encoded, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = packing.pack_documents(
        read_documents(spark, sf_dir), tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's pre-tokens and the tokens in its most likely segmentation."""
    scores = token_counts.read_piece_scores(tokenizer_path(PIECE_MODEL))
    return token_counts.count_tokens(read_documents(spark, sf_dir), scores)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles and a similarity threshold of 0.8."""
    settings = near_dedup.NearDuplicateSettings(shingle_words=2)
    return near_dedup.near_duplicate_classes(read_documents(spark, sf_dir), settings)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the one-third holdout split used for evaluation. False for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the data directory's labels, excluding the holdout split."""
    return toxicity.fit_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir).where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, spans as `start:end` and holdout flag."""
    scored = toxicity.score_toxicity(
        read_documents(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)), ","
    ).alias("spans")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, spans
    )


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot. A `law` of `rows` means shard row counts differ by at most one."""
    size = (
        (F.octet_length(sanitize_text()) + ROW_OVERHEAD_BYTES)
        .cast("long")
        .alias("size")
    )
    manifest = read_documents(spark, sf_dir).select(
        "doc_id", "source", size, F.crc32(sanitize_text()).alias("text_crc32")
    )
    sharded = sharding.interleave_shards(
        materialize_to_parquet(manifest, "manifest"),
        N_SHARDS,
        key=("doc_id", "text_crc32"),
    )
    balance_rule = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_rule,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece; return hashes of its ids, text and byte offsets."""
    model_file = tokenizer_path(PIECE_MODEL)
    encoded = sentence_pieces.encode_with_offsets(
        read_documents(spark, sf_dir), model_file
    )
    return sentence_pieces.decode_pieces(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        (F.element_at("bounds", -1) - F.element_at("bounds", 1))
        .cast("long")
        .alias("spanned_bytes"),
        F.xxhash64("bounds").alias("bounds_hash"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed by five filters, per language and filter order.

    The filters drop texts that are short (A), repetitive (B), uppercase-heavy (C), marked up (D) or duplicates (E).
    """
    signals = filter_audit.quality_signals(
        read_documents(spark, sf_dir), part=F.col("lang")
    )
    labelled = filter_audit.with_label_flags(
        signals, read_labels(spark, sf_dir), ["quality", "toxic"]
    )
    drop_conditions = {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
        "C": 100 * F.col("capitals") > 10 * F.col("code_points"),
        "D": F.col("has_markup"),
        "E": F.col("is_copy"),
    }
    loss_metrics = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    audit = filter_audit.audit_filters(
        labelled, drop_conditions, F.col("part"), loss_metrics
    )
    return audit.select(*audit.drop("shapley").columns, "shapley")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    return lexical_search.search(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
