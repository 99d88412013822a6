from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabgrove.llm import queries
from tabgrove.llm.sharding import interleave_shards, write_shards
from tests.llm import corpora


@pytest.fixture(scope="module")
def table(spark):
    sources = (
        ["hot"] * 600 + ["mid"] * 250 + [None] * 83 + [f"tiny{i}" for i in range(70)]
    )
    rows = [
        (i if i % 50 else None, source, i % 7, "old")
        for i, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source string, rank int, shard string"
    )


def test_shards_are_balanced_contiguous_and_stratified_by_source(table):
    rows = interleave_shards(table, 8).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        row[:3] for row in table.collect()
    )
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (125, 126) and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))
        source_counts = Counter(row.source for row in shard_rows)
        assert [
            source_counts[source] for source in ("hot", "mid", None)
        ] == pytest.approx([75, 31.25, 10.4], rel=0.07, abs=1.5)


def test_shard_assignment_matches_reference_sort_by_fractional_rank(table):
    table = table.where("doc_id IS NOT NULL")
    docs_by_source = defaultdict(list)
    hashed_df = table.select(
        "doc_id", F.xxhash64(F.lit(0), "source"), F.xxhash64(F.lit(0), "doc_id")
    )
    for doc_id, source_hash, doc_hash in hashed_df.collect():
        docs_by_source[source_hash].append((doc_hash % 2**64, doc_id))
    ranked = sorted(
        (
            (rank + Fraction(source_hash % 2**64 >> 44, 2**20)) / len(docs),
            source_hash,
            doc_id,
        )
        for source_hash, docs in docs_by_source.items()
        for rank, (_, doc_id) in enumerate(sorted(docs))
    )
    shards = [position * 7 // len(ranked) for position in range(len(ranked))]
    expected = [
        (shard, position - shards.index(shard), ranked[position][2])
        for position, shard in enumerate(shards)
    ]
    assert (
        sorted(interleave_shards(table, 7).select("shard", "slot", "doc_id").collect())
        == expected
    )


def test_mixture_shards_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *corpora.make_edge_case_rows(),
        (60, corpora.generate_text(5, 150_000)),
        *((doc_id, "copy") for doc_id in range(100, 200)),
    ]
    actual = queries.mixture_shards(
        spark, corpora.write_data_dir(tmp_path, rows)
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 16, crc32(text), "rows", None)
        for doc_id, text in encoded_rows
    )
    assert Counter((*row[:4], row.grown_shard) for row in actual) == expected
    assert sorted((row.shard, row.slot) for row in actual) == [
        (shard, slot) for shard in range(40) for slot in range(3)
    ]


def test_sharding_depends_on_seed_but_not_on_partitioning(spark, table, as_if_large):
    baseline = Counter(interleave_shards(table, 5).collect())
    assert Counter(interleave_shards(table, 5, seed=1).collect()) != baseline
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert Counter(interleave_shards(table.repartition(7), 5).collect()) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_rows_get_distinct_shards_when_fewer_rows_than_shards(spark):
    rows = interleave_shards(
        corpora.documents(spark, corpora.make_edge_case_rows()), 40
    ).collect()
    assert len({row.shard for row in rows}) == len(corpora.make_edge_case_rows()) and {
        row.slot for row in rows
    } == {0}


def test_written_shards_are_sorted_by_slot(table, tmp_path):
    write_shards(interleave_shards(table, 3), str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (334, 335)
