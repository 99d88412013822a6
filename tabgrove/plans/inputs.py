"""Loaders for the census tables and stored models shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.models.trees import BoosterModel, ForestModel
from tabgrove.operators.cleaning import clean
from tabgrove.operators.evaluation import normalize_scores
from tabgrove.operators.thresholds import Scenario, collect_scenarios
from tabgrove.runtime import repartition_if_needed
from tabgrove.sources.csv import parse_lines
from tabgrove.sources.tables import read_table

RECORD_KEY = ("record_id",)
MODEL_KEY = ("model_name",)

FOREST = "random_forest"
BOOSTER = "gradient_boosting"


def load_labelled_records(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load and clean the census records, returning `record_id`, `label`, the features and any `keep` columns."""
    return clean(
        read_table(spark, data_dir, "census_records"),
        CENSUS_ROLES,
        [*RECORD_KEY, *keep],
    )


def load_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data lines of the census CSV files and parse them into string fields."""
    return parse_lines(
        repartition_if_needed(read_table(spark, data_dir, "census_lines")), CSV_HEADER
    )


def load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log and normalize it for evaluation."""
    return normalize_scores(read_table(spark, data_dir, "score_log"))


def gain_scenarios(spark: SparkSession, data_dir: str) -> list[Scenario]:
    """Load the cost-benefit scenarios that define the gain from acting on a score."""
    return collect_scenarios(read_table(spark, data_dir, "gain_scenarios"))


def load_stored_forest(spark: SparkSession, data_dir: str) -> ForestModel:
    """Load the production random forest from its node table."""
    return ForestModel.from_table(
        read_table(spark, data_dir, "forest_nodes"), CENSUS_ROLES
    )


def load_stored_booster(spark: SparkSession, data_dir: str) -> BoosterModel:
    """Load the production gradient-boosted model from its node table."""
    return BoosterModel.from_table(
        read_table(spark, data_dir, "booster_nodes"), CENSUS_ROLES
    )
