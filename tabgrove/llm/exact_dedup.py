"""Incremental exact deduplication of an append-only document folder, using Structured Streaming.

Texts are duplicates if they are identical after lowercasing A-Z; null text is treated as empty.
Each duplicate group keeps the row with the largest `doc_id`. Null ids rank lowest, and if several
rows share the same id and text, exactly one is kept. Texts are compared in full regardless of
length, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabgrove.llm.corpus import sanitize_text
from tabgrove.operators.grouping import salted_join
from tabgrove.runtime import broadcast_if_small, new_work_dir, materialize_to_parquet
from tabgrove.sources.tables import stream_parquet
from tabgrove.sources.versions import VersionedFolder
from tabgrove.streaming.base import StreamJob, batch_tag

_LOCATOR_COLUMNS = ["file", "row"]
_ROW_REF_SCHEMA = "doc_id long, file string, row long"
_LEDGER_SCHEMA = f"digest string, {_ROW_REF_SCHEMA}"
_BATCH_SCHEMA = f"{_LEDGER_SCHEMA}, copies long, holder struct<{_ROW_REF_SCHEMA}>, witness struct<file string, row long>"

# Text lookups filter on up to this many file paths, so that the scan can prune all other files.
_MAX_NAMED_FILES = 10_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


class ExactDeduplicator(StreamJob):
    """Streaming job that deduplicates the Parquet files at `source`. Files may be added but never modified.

    Each new row is hashed once and appended to a ledger with its locator (file path and row index).
    For each digest, the state store (RocksDB unless the session configures another provider) holds
    the row count (`copies`), the id and locator of the row to keep (`holder`), and the locator of
    the first row seen (`witness`). The state contains no text and never expires. Rows are partially
    aggregated before the shuffle, so a heavily duplicated text does not become a hot key.

    Before committing, each micro-batch uses the locators to fetch its duplicate candidates and their
    witnesses, and compares the full texts. A hash collision therefore never drops a document.
    """

    CLOSES_STORES = True

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        interval: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, folder, interval)
        self.source = source.rstrip("/")
        self.digest = digest
        self.schema = spark.read.parquet(source).schema
        self.batches = VersionedFolder(spark, self._path("batches"))

    def start(self) -> list[StreamingQuery]:
        """Start the ledger ingestion query and the stateful aggregation query."""
        documents = stream_parquet(self.spark, self.source, self.schema)
        hashed_rows = _select_with_locator(documents).select(
            self.digest(_normalised_text()).alias("digest"), "doc_id", *_LOCATOR_COLUMNS
        )
        ledger_query = self._append(hashed_rows, "ledger")
        if not self.interval:
            ledger_query.awaitTermination()
        ledger_rows = self.spark.readStream.schema(_LEDGER_SCHEMA).parquet(
            self._path("ledger")
        )
        state_updates = ledger_rows.groupBy("digest").agg(
            *_duplicate_group_aggregates(),
            F.first(F.struct(*_LOCATOR_COLUMNS)).alias("witness"),
        )
        # Each micro-batch contains its new ledger rows, plus the updated state of any of their digests with duplicates.
        batches = ledger_rows.unionByName(
            state_updates.where(F.col("copies") > 1), allowMissingColumns=True
        )
        return [
            ledger_query,
            self._on_each_batch(batches, "holders", self._take_in, "update"),
        ]

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `file` and `row` for each ingested row.

        Text is only read for digests with a detected hash collision.
        """
        versions = self.batches.versions()
        ledger_rows, state_updates = _split_ledger_and_state(
            self.batches.read_parts(versions, "rows", _BATCH_SCHEMA)
        )
        self._require_in_place(ledger_rows)
        latest_state = state_updates.groupBy("digest").agg(
            F.max("copies").alias("copies"), F.max("holder").alias("holder")
        )
        rows = salted_join(
            ledger_rows, latest_state, ["digest"], _LOCATOR_COLUMNS, "left"
        )
        collisions = self.batches.read_parts(versions, "collisions", "digest string")
        if not collisions.isEmpty():
            regrouped_rows = self._divided_by_text(
                salted_join(
                    ledger_rows, collisions.distinct(), ["digest"], _LOCATOR_COLUMNS
                )
            )
            rows = rows.join(regrouped_rows, _LOCATOR_COLUMNS, "anti").unionByName(
                regrouped_rows
            )
        survivor = F.coalesce("holder", F.struct("doc_id", *_LOCATOR_COLUMNS))
        return rows.select(
            "doc_id",
            survivor.doc_id.alias("keep_id"),
            F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
            ((survivor.file == F.col("file")) & (survivor.row == F.col("row"))).alias(
                "kept"
            ),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def kept_documents(self) -> DataFrame:
        """Return the ingested rows that remain after deduplication, with all their columns."""
        dedup_results = materialize_to_parquet(
            self.verdicts().select(*_LOCATOR_COLUMNS, "kept"), "verdicts"
        )
        ingested_files = broadcast_if_small(
            dedup_results.select(F.col("file").alias("taken_in")).distinct()
        )
        duplicates = broadcast_if_small(dedup_results.where(~F.col("kept")))
        documents = self._documents()
        rows = documents.select(
            F.struct("*").alias("columns"), *_locator_columns(documents)
        )
        return (
            rows.join(ingested_files, rows.file == ingested_files.taken_in, "semi")
            .join(duplicates, _LOCATOR_COLUMNS, "anti")
            .select("columns.*")
        )

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        if any(
            version.tag == batch_tag(batch_id) for version in self.batches.versions()
        ):
            # The state store only commits once the batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with self.batches.commit(batch_tag(batch_id)) as version:
            batch.write.parquet(f"{version.path}/rows")
            ledger_rows, state_updates = _split_ledger_and_state(
                self.spark.read.schema(_BATCH_SCHEMA).parquet(f"{version.path}/rows")
            )
            candidates = salted_join(
                ledger_rows,
                state_updates.select("digest"),
                ["digest"],
                _LOCATOR_COLUMNS,
            ).select("digest", *_LOCATOR_COLUMNS)
            texts = self._fetched(
                candidates.union(state_updates.select("digest", "witness.*"))
            )
            collisions = (
                texts.select("digest", "text")
                .distinct()
                .groupBy("digest")
                .count()
                .where("count > 1")
            )
            collisions.select("digest").write.parquet(f"{version.path}/collisions")

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _fetched(self, locators: DataFrame) -> DataFrame:
        """Look up the `doc_id` and normalized `text` for each row of `locators`, keeping its `digest`."""
        locators, documents = broadcast_if_small(
            locators.select("digest", *_LOCATOR_COLUMNS).distinct()
        ), _select_with_locator(self._documents())
        files = [
            row.file
            for row in locators.select("file")
            .distinct()
            .limit(_MAX_NAMED_FILES + 1)
            .collect()
        ]
        if len(files) <= _MAX_NAMED_FILES:
            documents = documents.where(F.col("file").isin(files))
        return documents.join(locators, _LOCATOR_COLUMNS).withColumn(
            "text", _normalised_text()
        )

    def _divided_by_text(self, ledger_rows: DataFrame) -> DataFrame:
        texts = self._fetched(ledger_rows)
        groups = texts.groupBy("text").agg(*_duplicate_group_aggregates())
        return salted_join(texts, groups, ["text"], _LOCATOR_COLUMNS).drop("text")

    def _require_in_place(self, ledger_rows: DataFrame) -> None:
        """Raise if an ingested file is missing or its row count has changed, since that invalidates its locators."""
        ingested_counts, current_counts = (
            rows.groupBy("file").count()
            for rows in (ledger_rows, _select_with_locator(self._documents()))
        )
        if not ingested_counts.join(
            current_counts, ["file", "count"], "anti"
        ).isEmpty():
            raise RuntimeError(
                f"Rows that were taken in are no longer at their place in {self.source}."
            )


def deduplicate_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> ExactDeduplicator:
    """Ingest all files at `source` and return the job. Pass the `folder` of a previous run to hash only new files."""
    job = ExactDeduplicator(spark, source, folder or new_work_dir(spark, "exact-dedup"))
    job.catch_up()
    return job


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the deduplicated rows with all their columns.

    Every row needs a locator, so any input other than a plain scan of a Parquet folder is materialized first.
    """
    source = _get_source_folder(documents)
    if source is None:
        source = new_work_dir(documents.sparkSession, "documents")
        documents.write.parquet(source)
    return deduplicate_files(documents.sparkSession, source).kept_documents()


def _get_source_folder(documents: DataFrame) -> str | None:
    folders = {unquote(file).rpartition("/")[0] for file in documents.inputFiles()}
    if len(folders) != 1:
        return None
    [folder] = folders
    for candidate_path in dict.fromkeys(
        [folder, folder.replace("file:///", "file:/"), folder.removeprefix("file://")]
    ):
        if documents.sameSemantics(
            documents.sparkSession.read.schema(documents.schema).parquet(candidate_path)
        ):
            return candidate_path
    return None


def _split_ledger_and_state(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split micro-batch output into ledger rows and state updates."""
    ledger_rows = batches.where(F.col("copies").isNull()).select(
        "digest", "doc_id", *_LOCATOR_COLUMNS
    )
    return ledger_rows, batches.where(F.col("copies").isNotNull()).select(
        "digest", "copies", "holder", "witness"
    )


def _locator_columns(documents: DataFrame) -> list[Column]:
    metadata = documents.metadataColumn("_metadata")
    return [metadata.file_path.alias("file"), metadata.row_index.alias("row")]


def _select_with_locator(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        *_locator_columns(documents),
    )


def _normalised_text() -> Column:
    """Lowercase A-Z only.

    Spark's `lower` also converts non-ASCII letters, and `translate` costs microseconds per character.
    """
    text = sanitize_text()
    runs = F.regexp_extract_all(text, F.lit("[A-Z]+|[^A-Z]+"), 0)

    def lowercase_ascii(run: Column) -> Column:
        return F.when(F.ascii(run).between(ord("A"), ord("Z")), F.lower(run)).otherwise(
            run
        )

    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.concat_ws("", F.transform(runs, lowercase_ascii))
    )


def _duplicate_group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("copies"),
        F.max(F.struct("doc_id", *_LOCATOR_COLUMNS)).alias("holder"),
    ]
