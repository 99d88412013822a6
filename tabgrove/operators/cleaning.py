"""Row-level cleaning. Each step is a single projection and supports batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType

from tabgrove.functions.values import (
    binary_label,
    category,
    column,
    parse_number,
    nan_to_null,
)
from tabgrove.roles import LABEL, ColumnRoles


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns, including those with a dot in their name. Missing columns are ignored."""
    return df.withColumnsRenamed(dict(names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Missing columns are ignored."""
    return df.drop(*names)


def binarize_label(
    df: DataFrame, target: str, negative: str, null_as: int | None = 1
) -> DataFrame:
    """Add `label`: 0 where `target` is exactly `negative`, else 1.

    A null target maps to `null_as`; pass None to leave such rows unlabelled.
    """
    return df.withColumn(LABEL, binary_label(column(target), negative, null_as))


def fill_categoricals(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace null categories with `unknown`. All other strings are left unchanged."""
    return df.withColumns({name: category(column(name)) for name in names})


def cast_numerics(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double. NaN and non-numeric strings become null."""

    def to_double(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return nan_to_null(column(name))
        return parse_number(column(name).cast("string"))

    return df.withColumns({name: to_double(name) for name in names})


def clean(raw_df: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()) -> DataFrame:
    """Clean a raw labelled table for encoding, returning the `keep` columns, `label` and the features."""
    return (
        raw_df.transform(rename_columns, roles.renamed)
        .transform(drop_columns, roles.dropped)
        .transform(binarize_label, roles.target, roles.negative)
        .transform(fill_categoricals, roles.categorical)
        .transform(cast_numerics, roles.continuous)
        .select(*map(column, (*keep, LABEL, *roles.features)))
    )
