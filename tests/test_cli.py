import random

import pytest

from tabgrove import cli


def test_compare_supports_csv_files_with_custom_schema(spark, tmp_path, capsys):
    rng = random.Random(0)
    (tmp_path / "in").mkdir()
    for filename in ("a.csv", "b.csv"):
        rows = [(rng.choice(["01", "1", ""]), rng.randint(1, 9)) for _ in range(300)]
        lines = [
            f"{code},{size},{'yes' if code == '01' and size > 3 else 'no'}"
            for code, size in rows
        ]
        (tmp_path / "in" / filename).write_text(
            "\n".join(["code,size.cm,bought", *lines])
        )
    column_args = "--target bought --negative no --categorical code --continuous size --rename size.cm size"
    cli.main(
        f"compare {tmp_path}/in {column_args} --trees 50 --rounds 15 --depth 3 --output {tmp_path}/out".split()
    )
    reports = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {row.model for row in reports} == {"random_forest", "gradient_boosting"}
    assert all(
        (row.input_rows, row.width) == (600, 3) and row.accuracy > 0.95
        for row in reports
    )
    assert "size.cm: integer" in capsys.readouterr().out


def test_compare_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("colour,bought\nred,no\n")
    with pytest.raises(ValueError, match=r"lacks \['color'\]"):
        cli.main(
            f"compare {tmp_path}/in.csv --target bought --categorical color --continuous".split()
        )


def test_run_prints_job_result(spark, small_dir, capsys):
    cli.main(["run", "row_count", small_dir])
    assert "1100" in capsys.readouterr().out


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        {"census_income_comparison", "stream_daily_gain", "log_loss"}
        <= descriptions.keys()
        == cli.get_job_registry().keys()
    )


def test_folder_option_is_rejected_for_stateless_job(small_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "row_count", small_dir, "--folder", str(tmp_path)])
