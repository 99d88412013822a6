"""Scalar expressions for raw values: column names, numbers, categories, labels and random numbers."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabgrove.roles import UNKNOWN

DEFAULT_SEED = 42

# Up to this many edges, binary search is unrolled into nested comparisons that Spark can compile.
# Longer edge lists fall back to a loop.
_MAX_UNROLLED_EDGES = 256

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this passes all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal to match the tables. A plain `lit` would assume the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def nan_to_null(value: Column) -> Column:
    """Cast a numeric value to double, replacing NaN with null."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def category(value: Column) -> Column:
    """Cast a categorical value to string, replacing null with `unknown`."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def feature_cross(*values: Column) -> Column:
    """Cross `values` into one category per combination. Null is treated as a distinct value."""
    return F.to_json(F.array(*(value.cast("string") for value in values)))


def binary_label(target: Column, negative: str, null_as: int | None = 1) -> Column:
    """Encode the target as 0 if it exactly matches `negative`, `null_as` if it is null, and 1 otherwise."""
    return (
        F.when(target.isNull(), F.lit(null_as).cast("int"))
        .when(target.cast("string") == negative, 0)
        .otherwise(1)
    )


def deterministic_uniform(
    keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the row's key columns.

    The result is stable across task retries and repartitioning. Different salts produce
    independent values.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *map(column, keys))
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def search_sorted(name: str, edges: Sequence[float], *, inclusive: bool) -> Column:
    """Count the sorted `edges` that are less than the value of column `name`, using binary search.

    With `inclusive`, edges equal to the value are also counted. Null input returns null.
    """
    if len(edges) > _MAX_UNROLLED_EDGES:
        return _search_sorted_loop(column(name), edges, inclusive)
    quoted_name = quoted(name)
    comparison_op = "<" if inclusive else "<="

    def build_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        edge = f"double('{float(edges[mid])!r}')"
        return f"if({quoted_name} {comparison_op} {edge}, {build_sql(low, mid)}, {build_sql(mid + 1, high)})"

    return F.expr(f"if({quoted_name} is null, null, {build_sql(0, len(edges))})")


def _search_sorted_loop(
    value: Column, edges: Sequence[float], inclusive: bool
) -> Column:
    edge_array = literal_array(map(float, edges), "double")
    strides = literal_array(
        [2**power for power in reversed(range(len(edges).bit_length()))], "int"
    )

    def advance(position: Column, stride: Column) -> Column:
        edge = F.get(edge_array, position + stride - 1)
        return F.when(
            edge <= value if inclusive else edge < value, position + stride
        ).otherwise(position)

    return F.when(value.isNotNull(), F.aggregate(strides, F.lit(0), advance))
