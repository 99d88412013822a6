"""Schemas and readers for the census tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabgrove.census import CENSUS_ROLES

_FEATURES_DDL = ", ".join(
    [f"{name} string" for name in CENSUS_ROLES.categorical]
    + [f"{name} int" for name in CENSUS_ROLES.continuous]
)
_NODE_DDL = "node_id bigint, tree_no int, node_no int, feature string, category string"

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "census_records": (
        f"record_id bigint, district_id bigint, collected_at timestamp_ntz, {_FEATURES_DDL}, "
        "fnlwgt int, income string, remarks string"
    ),
    "census_lines": "line_id bigint, file_id bigint, line_no int, line string",
    "census_arrivals": (
        "arrival_id bigint, record_id bigint, revision int, withdrawn boolean, district_id bigint, "
        f"collected_at timestamp_ntz, received_at timestamp_ntz, {_FEATURES_DDL}"
    ),
    "income_checks": "check_id bigint, record_id bigint, checked_at timestamp_ntz, income string",
    "score_log": (
        "score_id bigint, record_id bigint, district_id bigint, model_name string, "
        "scored_at timestamp_ntz, logged_at timestamp_ntz, label int, prediction double, "
        "probability array<double>"
    ),
    "forest_nodes": f"{_NODE_DDL}, fill_value double, threshold double, node_value double",
    "booster_nodes": (
        f"{_NODE_DDL}, fill_value double, threshold double, missing_left boolean, node_value double"
    ),
    "districts": "district_id bigint, district_name string, region_name string",
    "gain_scenarios": (
        "scenario_id bigint, scenario_name string, gain_true_positive int, "
        "cost_false_positive int, threshold double"
    ),
}

# Per-core limit on the bytes of backlog that one micro-batch reads.
BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], maxBytesPerTrigger=batch_bytes
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream a single Parquet file or a Parquet directory, which may be partitioned."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(
        hadoop_path
    ):
        # The file source accepts a literal path only for an existing directory; anything else needs a glob.
        parent, slash, name = path.rpartition("/")
        path = parent + slash + "{" + name.replace(",", r"\,") + "}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
