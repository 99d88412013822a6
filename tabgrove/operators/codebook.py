"""Dictionary encoding of multiple columns into dense integer codes, at any cardinality."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import literal_array
from tabgrove.operators.grouping import get_top_k_per_group, with_rank
from tabgrove.runtime import cached, checkpoint_to_shared_dir, create_local_df

# Number of most frequent values per feature that are inlined in the query plan as literals.
COMMON_VALUES = 256


@dataclass(frozen=True)
class Codebook:
    """Maps the k distinct values of each feature to the codes 0 to k-1.

    `entries` has the columns `feature`, `value`, `n` and `code`. The most frequent values are also
    held in `common` and are encoded by an expression. Only features with additional values need a
    join, and frequent values never match in it.
    """

    entries: DataFrame
    common: Mapping[str, Mapping[str | float, int]]
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, counts: DataFrame, by_frequency: bool) -> "Codebook":
        """Assign codes to (`feature`, `value`, `n`) rows by descending `n` and then value, or by value alone.

        Strings are ordered by code point.
        """
        with cached(counts.select("feature", "value", "n")) as counts:
            top_rows_by_feature = _collect_most_frequent(counts, COMMON_VALUES + 1)
            if any(len(rows) > COMMON_VALUES for rows in top_rows_by_feature.values()):
                order_by = [F.desc("n"), "value"] if by_frequency else ["value"]
                ranked_df = with_rank(counts, ["feature"], order_by, "code", "size")
                entries = ranked_df.select(*counts.columns, F.col("code").cast("int"))
                return cls.from_entries(checkpoint_to_shared_dir(entries))

        common, entries = {}, []
        for feature, rows in top_rows_by_feature.items():
            values = [row.value for row in rows]
            codes = {
                value: code
                for code, value in enumerate(values if by_frequency else sorted(values))
            }
            common[feature] = {value: codes[value] for value in values}
            entries += [(feature, row.value, row.n, codes[row.value]) for row in rows]
        schema = f"{counts.schema.toDDL()}, code int"
        sizes = {feature: len(codes) for feature, codes in common.items()}
        return cls(create_local_df(counts.sparkSession, entries, schema), common, sizes)

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Codebook":
        """Build a codebook from entries that already have codes assigned."""
        top_rows_by_feature = _collect_most_frequent(entries, COMMON_VALUES)
        common = {
            name: {row.value: row.code for row in rows}
            for name, rows in top_rows_by_feature.items()
        }
        sizes = {name: len(codes) for name, codes in common.items()}
        if COMMON_VALUES in sizes.values():
            sizes = dict(entries.groupBy("feature").count().collect())
        return cls(entries, common, sizes)

    def size(self, feature: str) -> int:
        """Return the number of distinct values of the feature."""
        return self.sizes.get(feature, 0)

    def values_of(
        self, codes: Collection[tuple[str, int]]
    ) -> dict[tuple[str, int], str | float]:
        """Decode (feature, code) pairs to their original values."""
        decoded = {
            (name, code): v
            for name, common in self.common.items()
            for v, code in common.items()
        }
        if rare_codes := set(codes) - decoded.keys():
            rare_codes_df = create_local_df(
                self.entries.sparkSession, rare_codes, "feature string, code int"
            )
            rows = self.entries.join(
                rare_codes_df, ["feature", "code"], "left_semi"
            ).collect()
            decoded |= {(row.feature, row.code): row.value for row in rows}
        return {pair: decoded[pair] for pair in codes}

    def with_codes(
        self, df: DataFrame, wanted: Mapping[str, tuple[str, Column]]
    ) -> DataFrame:
        """Add a code column for each `name: (feature, value)` item in `wanted`. Unseen values map to null."""
        encoded_df = df.withColumns(
            {name: self._common_code(*source) for name, source in wanted.items()}
        )
        for name, (feature, value) in wanted.items():
            if self.size(feature) > len(self.common.get(feature, ())):
                encoded_df = self._with_rare_codes(encoded_df, name, feature, value)
        return encoded_df

    def _common_code(self, feature: str, value: Column) -> Column:
        """Look up a common value's code by linear search, most frequent first so that it usually ends early."""
        codes = self.common.get(feature)
        if not codes:
            return F.lit(None).cast("int")
        value_type = self.entries.schema["value"].dataType.simpleString()
        position = F.array_position(literal_array(codes, value_type), value).cast("int")
        return F.get(literal_array([None, *codes.values()], "int"), position)

    def _with_rare_codes(
        self, df: DataFrame, name: str, feature: str, value: Column
    ) -> DataFrame:
        """Fill in the codes of rare values. Spark chooses the join strategy based on the codebook size.

        Rows that are already encoded match nothing. Their join key is salted with the partition ID
        so that a shuffle does not skew them into a single task.
        """
        lookup_df = self.entries.where(F.col("feature") == feature).select(
            F.col("value").alias("_value"),
            F.lit(-1).alias("_lane"),
            F.col("code").alias("_code"),
        )
        salt = F.when(F.col(name).isNull() & value.isNotNull(), -1).otherwise(
            F.spark_partition_id()
        )
        return (
            df.withColumns({"_value": value, "_lane": salt})
            .join(lookup_df, ["_value", "_lane"], "left")
            .withColumn(name, F.coalesce(name, "_code"))
            .drop("_value", "_lane", "_code")
        )


def _collect_most_frequent(counts: DataFrame, k: int) -> dict[str, list]:
    """Collect the top `k` rows per feature, ordered by descending `n` and then value."""
    top_rows = get_top_k_per_group(
        counts, ["feature"], [F.desc("n"), "value"], k, "_position"
    ).collect()
    rows_by_feature = defaultdict(list)
    for row in sorted(top_rows, key=lambda row: (row.feature, row["_position"])):
        rows_by_feature[row.feature].append(row)
    return rows_by_feature
