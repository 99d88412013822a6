from pathlib import Path
from urllib.parse import urlparse

import pytest

from tabgrove import runtime
from tabgrove.runtime import scratch_tables, scratch_work, materialize_to_parquet


def input_files_exist(df) -> bool:
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_work_removes_only_tables_created_in_its_scope(spark):
    before_df = materialize_to_parquet(spark.range(3), "before")
    with scratch_tables(spark, "results") as materialize:
        with scratch_work(spark, "step"):
            inside_df = materialize_to_parquet(before_df, "inside")
            result_df = materialize(inside_df)
        after_df = materialize_to_parquet(result_df, "after")
        assert [
            input_files_exist(df) for df in (before_df, inside_df, result_df, after_df)
        ] == [True, False, True, True]
    assert sorted(row.id for row in after_df.collect()) == [0, 1, 2]


def test_scratch_work_cleans_up_after_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_work(spark, "step"):
        inside_df = materialize_to_parquet(spark.range(3), "inside")
        raise ZeroDivisionError
    assert not input_files_exist(inside_df)
    assert (
        "/step-" not in materialize_to_parquet(spark.range(3), "after").inputFiles()[0]
    )


def test_driver_memory_is_released_after_each_materialization(spark, monkeypatch):
    release_calls = []
    original_release = runtime.release_driver_memory
    monkeypatch.setattr(
        runtime,
        "release_driver_memory",
        lambda session: release_calls.append(original_release(session)),
    )
    assert (
        materialize_to_parquet(spark.range(3), "numbers").count() == 3
        and len(release_calls) == 1
    )
