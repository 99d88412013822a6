"""Per-task memory and data collected to the driver during training must stay bounded as the input grows."""

import numpy as np
import pyarrow as pa

from tabgrove.models import blocks


def test_partitions_are_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    with blocks.packed(
        spark.range(3_000), 3_000, ["id"], lambda rows: {"id": rows["id"].to_numpy()}
    ) as blocks_rdd:
        ids_per_block = [block["id"] for block in blocks_rdd.collect()]
        assert blocks_rdd.getNumPartitions() == 2
    assert max(map(len, ids_per_block)) == 100 and sorted(
        np.concatenate(ids_per_block)
    ) == list(range(3_000))


def test_wide_rows_reduce_rows_per_block():
    batches = [pa.record_batch({"values": [[0.5] * 1_000] * 10})] * 9
    assert [
        len(block) for block in blocks.batches_to_blocks(batches, 1_000, 150_000)
    ] == [20, 20, 20, 20, 10]
