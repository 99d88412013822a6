"""Missing value imputation for continuous columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import column, nan_to_null

# The approximate median is an observed value, with a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000

_STATISTICS = {
    "mean": F.avg,
    "median": lambda values: F.percentile_approx(values, 0.5, MEDIAN_ACCURACY),
}


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str = "mean"
) -> dict[str, float]:
    """Compute each column's `mean` or `median` in one scan, ignoring null and NaN; 0 if all values are missing."""
    if strategy not in _STATISTICS:
        raise ValueError(
            f"strategy must be one of {sorted(_STATISTICS)}, not {strategy!r}."
        )
    if not columns:
        return {}
    statistics = df.agg(
        *(_STATISTICS[strategy](nan_to_null(column(n))) for n in columns)
    ).first()
    return {name: value or 0.0 for name, value in zip(columns, statistics)}


def filled(name: str, fill_value: float) -> Column:
    """Return the named column as a double, with null and NaN replaced by `fill_value`."""
    return F.coalesce(nan_to_null(column(name)), F.lit(fill_value))


def impute(
    df: DataFrame, fill_values: Mapping[str, float], suffix: str = "_imputed"
) -> DataFrame:
    """Add an imputed copy of each column in `fill_values`, named `<name><suffix>`."""
    return df.withColumns(
        {name + suffix: filled(name, v) for name, v in fill_values.items()}
    )
