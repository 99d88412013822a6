"""Discretize features into indexed bins that define the candidate splits."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import column, search_sorted
from tabgrove.operators.codebook import Codebook
from tabgrove.operators.encoding import FeatureEncoding
from tabgrove.operators.grouping import with_running_totals
from tabgrove.operators.imputation import impute
from tabgrove.operators.profiling import unpivot_features


@dataclass(frozen=True)
class QuantileBins:
    """Approximately equal-frequency bins, each defined by its inclusive upper bound."""

    tops: Mapping[str, list[float]]

    @classmethod
    def learn(cls, counts: DataFrame, max_bins: int) -> "QuantileBins":
        """Fit bins at exact quantiles. A feature with at most `max_bins` distinct values gets one bin per value."""
        totals = with_running_totals(
            counts.withColumn("distinct", F.lit(1)),
            ["feature"],
            ["value"],
            ["n", "distinct"],
        )
        is_quantile_boundary = F.expr(
            f"(n_before + n) * {max_bins} div n_total > n_before * {max_bins} div n_total"
        )
        upper_bounds = defaultdict(list)
        for row in totals.where(
            is_quantile_boundary | (F.col("distinct_total") <= max_bins)
        ).collect():
            upper_bounds[row.feature].append(row.value)
        return cls(
            {feature: sorted(values) for feature, values in upper_bounds.items()}
        )

    def size(self, feature: str) -> int:
        return len(self.tops.get(feature, ()))

    def values_of(
        self, codes: Collection[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        return {(feature, code): self.tops[feature][code] for feature, code in codes}

    def with_codes(self, df: DataFrame, column_specs: Mapping[str, tuple]) -> DataFrame:
        values_df = df.withColumns(
            {name: value for name, (_, value) in column_specs.items()}
        )
        return values_df.withColumns(
            {
                name: search_sorted(
                    name, self.tops.get(feature, [])[:-1], inclusive=False
                )
                for name, (feature, _) in column_specs.items()
            }
        )


@dataclass(frozen=True)
class Binning:
    """Maps each feature of a row to a bin index.

    A categorical feature has one bin per one-hot slot, and a continuous feature has bins in ascending
    order of value. The index after a feature's last bin is its *missing bin*, which holds categories
    without a slot and numeric values that equal the missing marker after null imputation.
    """

    encoding: FeatureEncoding
    missing: float | None
    numbers: QuantileBins | Codebook

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        encoding: FeatureEncoding,
        missing: float | None,
        max_bins: int | None,
    ) -> "Binning":
        """Fit bins to `df`. If `max_bins` is None, each distinct numeric value gets its own bin."""
        if not encoding.continuous:
            return cls(encoding, missing, QuantileBins({}))
        counts = (
            unpivot_features(
                impute(df, encoding.fill_values, suffix=""),
                continuous=encoding.continuous,
            )
            .where(~F.col("value").eqNullSafe(missing))
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"))
        )
        if max_bins is None:
            return cls(encoding, missing, Codebook.learn(counts, by_frequency=False))
        return cls(encoding, missing, QuantileBins.learn(counts, max_bins))

    @property
    def sizes(self) -> dict[str, int]:
        """The number of bins per feature, excluding the missing bin, in feature order."""
        continuous_sizes = {
            name: self.numbers.size(name) for name in self.encoding.continuous
        }
        return self.encoding.slot_counts | continuous_sizes

    @property
    def columns(self) -> list[str]:
        """The columns that `apply` adds, in feature order."""
        return [f"_bin_{index}" for index in range(len(self.sizes))]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a bin index column for each feature."""
        bin_cols = dict(zip(self.sizes, self.columns))
        indexed = self.encoding.index_and_impute(df).withColumns(
            {
                bin_cols[name]: column(f"{name}_indexed")
                for name in self.encoding.categorical
            }
        )
        column_specs = {
            bin_cols[name]: (
                name,
                F.nullif(column(f"{name}_imputed"), F.lit(self.missing)),
            )
            for name in self.encoding.continuous
        }
        return self.numbers.with_codes(indexed, column_specs).withColumns(
            {
                bin_cols[name]: F.least(bin_cols[name], F.lit(size))
                for name, size in self.sizes.items()
            }
        )

    def values_of(
        self, bins: Collection[tuple[str, int]]
    ) -> dict[tuple[str, int], str | float]:
        """Return the category or numeric upper bound for each (feature, bin) pair."""
        categorical_bins = {
            pair for pair in bins if pair[0] in self.encoding.categorical
        }
        continuous_bins = set(bins) - categorical_bins
        return self.encoding.vocabulary.values_of(
            categorical_bins
        ) | self.numbers.values_of(continuous_bins)
