"""Read and parse CSV files with a header row.

`read_csv` reads a DataFrame directly. The other functions use a *line table*, with the columns
`file_id`, `line_no` (1-based) and `line`. It preserves each row's source location and raw text,
which quarantining and reproducible splits require. A line table can be read from CSV files or from
a Parquet archive of them. Line tables do not support multiline fields.
"""

import csv
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabgrove.functions.values import column, parse_number
from tabgrove.runtime import repartition_if_needed, materialize_to_parquet

WELL_FORMED_COL = "has_all_fields"

# Ordered narrowest to widest: each type can represent all values of the preceding types.
_TYPES = ("int", "bigint", "double", "string")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'
_CSV_OPTIONS = {"escape": '"'}
_CORRUPT_RECORD_COL = "_unparsed"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files into a DataFrame. If `schema` is omitted, inferring it takes an extra pass."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, sep=sep, header=True, inferSchema=schema is None
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table from a `.parquet` archive, a CSV file or a directory of CSV files.

    Large files are read as parallel splits. Each line number is the position within its split plus
    the line count of the preceding splits, which avoids shuffling a whole file into one task.
    """
    if path.rstrip("/").endswith(".parquet"):
        return repartition_if_needed(spark.read.parquet(path))
    split_keys = ["file_id", "split_start"]
    raw_lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Materialize the positions, since a second scan might split the files differently.
    raw_lines = materialize_to_parquet(raw_lines, "csv-lines")
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    offsets = (
        raw_lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_keys,
            (F.sum("lines").over(file_window) - F.col("last_position")).alias("shift"),
        )
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return (
        repartition_if_needed(raw_lines)
        .join(offsets, split_keys)
        .select("file_id", line_no, "line")
    )


def get_line_key_columns(lines: DataFrame) -> list[str]:
    """Return the key columns of a line table: `line_id` if present, else `file_id` and `line_no`."""
    return ["line_id"] if "line_id" in lines.columns else ["file_id", "line_no"]


def get_common_header(lines: DataFrame) -> tuple[str, ...]:
    """Return the header's field names. Fields are parsed by position, so all headers must match."""
    header_lines = lines.where(F.col("line_no") == 1).select("line")
    [sample_line] = header_lines.agg(F.min("line")).first()
    if not sample_line:
        raise ValueError("The files must share one header, but one has none.")
    header = tuple(next(csv.reader([sample_line])))
    cols = [f"field_{i}" for i in range(len(header))]
    names = F.array(*(F.coalesce(col_name, F.lit("")) for col_name in cols))
    mismatch = (
        split_fields(header_lines, cols)
        .where(~F.col(WELL_FORMED_COL) | (names != F.lit(list(header))))
        .first()
    )
    if mismatch is not None:
        raise ValueError(
            f"The files must share one header, but have {sample_line!r} and {mismatch.line!r}."
        )
    return header


def stream_csv(spark: SparkSession, folder: str, header: Sequence[str]) -> DataFrame:
    """Stream the CSV files in `folder` as string columns plus `file_id`."""
    df = spark.readStream.options(**_CSV_OPTIONS).csv(
        folder, _text_schema(header), header=True
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_id"), *map(column, header)
    )


def is_data_line() -> Column:
    """Return a predicate that excludes the header and blank lines of a line table."""
    return (F.col("line_no") > 1) & (F.trim("line") != "")


def split_fields(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse `line` by position into one string column per field, and add `has_all_fields`.

    Values are not trimmed. Empty and missing fields become null, and extra fields are ignored.
    """
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    schema = F.lit(_text_schema([*header, _CORRUPT_RECORD_COL]).toDDL())
    # Spark's parser fails on a line with too many fields, so truncate to at most one extra field.
    truncated_line = F.regexp_extract(
        "line", rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(header)}}}", 0
    )
    parsed = lines.withColumn("_fields", F.from_csv(truncated_line, schema, options))
    fields = {name: F.col("_fields")[name] for name in header}
    well_formed = F.col("_fields")[_CORRUPT_RECORD_COL].isNull()
    return parsed.withColumns({**fields, WELL_FORMED_COL: well_formed}).drop("_fields")


def parse_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse the data lines of a batch or streaming line table, replacing `line` with string columns."""
    return split_fields(lines.where(is_data_line()), header).drop(
        "line", WELL_FORMED_COL
    )


def infer_schema(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return one row per string column, with the narrowest type that fits all of its values.

    `text_count` is the number of non-numeric values in the column.
    """
    rank_cols = [f"rank_{i}" for i in range(len(header))]
    ranked = df.select(
        *(_type_rank(column(f)).alias(r) for f, r in zip(header, rank_cols))
    )
    string_rank = _TYPES.index("string")
    summaries = [
        F.struct(
            F.lit(field_no).alias("field_no"),
            F.lit(name).alias("column_name"),
            F.lit(list(_TYPES))[F.coalesce(F.max(rank_col), F.lit(string_rank))].alias(
                "inferred_type"
            ),
            F.count("*").alias("n"),
            (F.count("*") - F.count(rank_col)).alias("null_count"),
            F.count_if(F.col(rank_col) == string_rank).alias("text_count"),
        )
        for field_no, (name, rank_col) in enumerate(zip(header, rank_cols), start=1)
    ]
    return ranked.agg(F.array(*summaries).alias("fields")).select(F.inline("fields"))


def with_inferred_types(
    df: DataFrame, header: Sequence[str], keep_text: Collection[str] = ()
) -> DataFrame:
    """Cast string columns to their inferred types, except those in `keep_text`.

    List categorical columns in `keep_text`: a numeric cast would merge `01` and `1` into one value.
    """
    inferred = infer_schema(
        df, [name for name in header if name not in keep_text]
    ).collect()
    return cast_fields(df, {row.column_name: row.inferred_type for row in inferred})


def cast_fields(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: column(name).try_cast(dtype) for name, dtype in types.items()}
    )


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _type_rank(text: Column) -> Column:
    """Return the index in `_TYPES` of the narrowest type that fits a value, or null for null input."""
    integer_rank = F.when(text.try_cast("int").isNotNull(), 0).when(
        text.try_cast("bigint").isNotNull(), 1
    )
    fallback_rank = F.when(
        (text == "NaN") | parse_number(text).isNotNull(), 2
    ).otherwise(3)
    return (
        F.when(text.isNull(), None)
        # Fast path: numbers never start with a letter, so such values skip the regex match.
        .when((text >= "A") & (text != "NaN"), 3).otherwise(
            F.coalesce(
                F.when(text.rlike(_INTEGER_PATTERN), integer_rank), fallback_rank
            )
        )
    )
