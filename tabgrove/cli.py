"""Command-line interface. See `python -m tabgrove --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabgrove.census import CENSUS_ROLES
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.plans import (
    boosters,
    comparison,
    evaluation,
    forests,
    preparation,
    serving,
    steps,
    wide,
)
from tabgrove.session import get_local_session, get_cluster_session
from tabgrove.streaming import census


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that take `spark` and `data_dir`, keyed by name."""
    return {
        name: func
        for module in (
            comparison,
            preparation,
            forests,
            boosters,
            wide,
            evaluation,
            serving,
            census,
            steps,
        )
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(func).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, defaulting to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_job_registry().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.folder:
        if "folder" not in inspect.signature(get_job_registry()[args.job]).parameters:
            parser.error(
                f"{args.job} keeps no tables or models, so it takes no --folder"
            )
    spark = get_local_session(args.local) if args.local else get_cluster_session()
    result_df = (
        _run_comparison(spark, args) if args.command == "compare" else _run(spark, args)
    )
    if args.output:
        result_df.write.parquet(args.output)
    elif args.command == "run":
        result_df.show(args.show, truncate=40)


def _run_comparison(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    roles = replace(
        CENSUS_ROLES,
        target=args.target,
        negative=args.negative,
        categorical=tuple(args.categorical),
        continuous=tuple(args.continuous),
        renamed=dict(args.rename) if args.rename else CENSUS_ROLES.renamed,
    )
    return comparison.compare_on_csv(
        spark,
        args.location,
        roles,
        forest=ForestSettings(trees=args.trees),
        boosting=BoostingSettings(rounds=args.rounds, max_depth=args.depth),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = {"folder": args.folder} if args.folder else {}
    return get_job_registry()[args.job](spark, args.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabgrove", description="Binary classification on large tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    compare_parser = subparsers.add_parser(
        "compare", help="train and report both models on CSV files"
    )
    compare_parser.add_argument(
        "location", help="a CSV file with a header, or a folder of them"
    )
    compare_parser.add_argument("--target", default=CENSUS_ROLES.target)
    compare_parser.add_argument(
        "--negative", default=CENSUS_ROLES.negative, help="the target value of class 0"
    )
    compare_parser.add_argument(
        "--categorical", nargs="*", default=CENSUS_ROLES.categorical, metavar="COLUMN"
    )
    compare_parser.add_argument(
        "--continuous", nargs="*", default=CENSUS_ROLES.continuous, metavar="COLUMN"
    )
    compare_parser.add_argument(
        "--rename", nargs=2, action="append", metavar=("OLD", "NEW")
    )
    compare_parser.add_argument(
        "--trees", type=int, default=ForestSettings.trees, help="of the forest"
    )
    compare_parser.add_argument(
        "--rounds", type=int, default=BoostingSettings.rounds, help="of boosting"
    )
    compare_parser.add_argument(
        "--depth",
        type=int,
        default=BoostingSettings.max_depth,
        help="of the boosted trees",
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of census tables"
    )
    run_parser.add_argument("job", choices=get_job_registry(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--folder", help="where the job keeps its tables, models and checkpoints"
    )
    run_parser.add_argument("--show", type=int, default=20, metavar="ROWS")

    for subparser in (compare_parser, run_parser):
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser
