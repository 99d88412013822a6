"""Encode categorical and continuous columns as one feature vector per row.

The vector has a block of one-hot slots for each categorical column, followed by one slot for each
continuous column. It matches the output of a Spark ML pipeline of `StringIndexer`, `OneHotEncoder`,
`Imputer` and `VectorAssembler`. Unlike with `StringIndexer`, the vocabulary stays distributed, and
empty or constant columns do not raise an error.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgrove.functions.values import category, column
from tabgrove.functions.vectors import sparse_vector
from tabgrove.operators.cleaning import fill_categoricals
from tabgrove.operators.codebook import Codebook
from tabgrove.operators.grouping import with_rank
from tabgrove.operators.imputation import impute, compute_fill_values
from tabgrove.operators.profiling import unpivot_features
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import create_local_df
from tabgrove.sources.stages import TablePersistenceMixin

FEATURES_COL = "features"


class FeatureEncoder(Estimator):
    """Estimator that fits a vocabulary per categorical column and a fill value per continuous column.

    Categories are indexed by descending frequency with ties broken by code point, or by code point
    alone if `by_frequency` is false. With `drop_last`, the last category gets no slot. A category
    not seen during fitting is encoded as all zeros, or fails the job if `unseen` is `error`.
    Categories with fewer than `min_count` rows are treated as unseen, which limits the vector size
    for free-text columns.

    As in Spark ML, slot names are stored in the vector column's metadata. They are built on the
    driver and included in every query plan and output file, so disable `names_slots` for large
    vocabularies. The vector values are the same, and the per-row cost is then independent of width.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        *,
        strategy: Literal["mean", "median"] = "mean",
        by_frequency: bool = True,
        drop_last: bool = True,
        unseen: Literal["zeros", "error"] = "zeros",
        min_count: int = 1,
        names_slots: bool = True,
    ):
        super().__init__()
        self.roles = roles
        self.strategy = strategy
        self.by_frequency = by_frequency
        self.drop_last = drop_last
        self.unseen = unseen
        self.min_count = min_count
        self.names_slots = names_slots

    def _fit(self, dataset: DataFrame) -> "FeatureEncoding":
        vocabulary = fit_vocabulary(
            dataset, self.roles.categorical, self.by_frequency, self.min_count
        )
        fill_values = compute_fill_values(dataset, self.roles.continuous, self.strategy)
        return FeatureEncoding(
            self.roles.categorical,
            fill_values,
            vocabulary,
            self.drop_last,
            self.unseen,
            self.names_slots,
        )


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], by_frequency: bool = True, min_count: int = 1
) -> Codebook:
    """Build the vocabulary of `columns` in a single scan, treating null as `unknown`."""
    if not columns:
        schema = "feature string, value string, n bigint, code int"
        return Codebook(create_local_df(df.sparkSession, [], schema), {}, {})
    return Codebook.learn(
        count_categories(df, columns).where(F.col("n") >= min_count), by_frequency
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as `n` per group, `feature` and `value` of `columns`, treating null as `unknown`."""
    unpivoted = unpivot_features(fill_categoricals(df, columns), columns, keep=by)
    return unpivoted.groupBy(*by, "feature", F.col("category").alias("value")).agg(
        F.count("*").alias("n")
    )


def describe_vocabulary(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `value_counts` of `columns` with the `category_index` and `slot` of the default encoding."""
    ranked = with_rank(
        counts, ["feature"], [F.desc("n"), "category"], "category_index", "size"
    )
    # `slot_offsets` has one row per feature, so a single-partition window and a broadcast are safe.
    position = F.array_position(F.lit(list(columns)), F.col("feature"))
    preceding_features = Window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slot_offsets = (
        ranked.groupBy("feature")
        .agg((F.count("*") - 1).alias("slots"))
        .select(
            "feature",
            F.coalesce(F.sum("slots").over(preceding_features), F.lit(0)).alias(
                "first"
            ),
        )
    )
    index = F.col("category_index")
    slot = (
        F.when(index < F.col("size") - 1, F.col("first") + index)
        .cast("int")
        .alias("slot")
    )
    return ranked.join(F.broadcast(slot_offsets), "feature").select(
        "feature", "category", "n", "positives", index.cast("int"), slot
    )


def index_categories(
    df: DataFrame, vocabulary: Codebook, columns: Sequence[str]
) -> DataFrame:
    """Add each category's index as the integer `<name>_indexed`; null if it is not in `vocabulary`."""
    lookups = {f"{name}_indexed": (name, category(column(name))) for name in columns}
    return vocabulary.with_codes(df, lookups)


class FeatureEncoding(Model, TablePersistenceMixin):
    """Model fitted by `FeatureEncoder`. The transform is stateless, so it supports streaming input.

    `transform` adds `<name>_indexed` and `<name>_encoded` for categorical columns,
    `<name>_imputed` for continuous ones, and the vector `features`.
    """

    def __init__(
        self,
        categorical: Sequence[str],
        fill_values: dict[str, float],
        vocabulary: Codebook,
        drop_last: bool = True,
        unseen: str = "zeros",
        names_slots: bool = True,
    ):
        super().__init__()
        self.categorical = tuple(categorical)
        self.continuous = tuple(fill_values)
        self.fill_values = fill_values
        self.vocabulary = vocabulary
        self.drop_last = drop_last
        self.unseen = unseen
        self.names_slots = names_slots

    @property
    def roles(self) -> ColumnRoles:
        """The roles of the encoded columns."""
        return ColumnRoles(self.categorical, self.continuous)

    @property
    def slot_counts(self) -> dict[str, int]:
        """The number of slots per feature, in feature order."""
        block_sizes = {
            n: max(self.vocabulary.size(n) - self.drop_last, 0)
            for n in self.categorical
        }
        return block_sizes | dict.fromkeys(self.continuous, 1)

    @property
    def first_slots(self) -> dict[str, int]:
        """The offset of each feature's first slot in the vector."""
        counts = self.slot_counts
        return dict(zip(counts, accumulate(counts.values(), initial=0)))

    @property
    def slot_ranges(self) -> dict[str, range]:
        """The range of slot indices for each feature."""
        counts = self.slot_counts
        return {
            name: range(offset, offset + counts[name])
            for name, offset in self.first_slots.items()
        }

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.slot_counts.values())

    def slots(self) -> DataFrame:
        """Return one row per `slot`, with its `feature` and either its `category` or its `fill_value`."""
        entries = self.vocabulary.entries
        offsets = self.first_slots
        counts = self.slot_counts
        blocks = [(name, offsets[name], counts[name]) for name in self.categorical]
        continuous_slots = [
            (offsets[name], name, None, fill) for name, fill in self.fill_values.items()
        ]
        spark = entries.sparkSession
        schema = "slot int, feature string, category string, fill_value double"
        categories = (
            entries.join(
                F.broadcast(
                    create_local_df(
                        spark, blocks, "feature string, first int, slots int"
                    )
                ),
                "feature",
            )
            .where(F.col("code") < F.col("slots"))
            .select(
                (F.col("first") + F.col("code")).alias("slot"),
                "feature",
                F.col("value").alias("category"),
            )
        )
        return create_local_df(spark, continuous_slots, schema).unionByName(
            categories, allowMissingColumns=True
        )

    def feature_at(self, slot: int) -> str:
        """Return the name of the feature that `slot` belongs to."""
        return [name for name, offset in self.first_slots.items() if offset <= slot][-1]

    def meanings(self, slots: Sequence[int]) -> dict[int, tuple[str, str | None]]:
        """Map a small number of slots to `(feature, category)`; the category is None for continuous features."""
        offsets = self.first_slots
        lookup_keys = {
            slot: (name := self.feature_at(slot), slot - offsets[name])
            for slot in slots
        }
        categories = self.vocabulary.values_of(
            [key for key in lookup_keys.values() if key[0] in self.categorical]
        )
        return {
            slot: (key[0], categories.get(key)) for slot, key in lookup_keys.items()
        }

    def index_and_impute(self, df: DataFrame) -> DataFrame:
        """Add the `_indexed` and `_imputed` columns, the compact form of the feature vector."""
        indexed = index_categories(df, self.vocabulary, self.categorical)
        if self.unseen == "error":
            indexed = indexed.withColumns(
                {f"{n}_indexed": _require_category_index(n) for n in self.categorical}
            )
        return impute(indexed, self.fill_values)

    def entries(self) -> list[tuple[Column, Column]]:
        """Return `(slot, value)` per feature for `index_and_impute` output; the value is 0 if no slot is set."""
        offsets = self.first_slots
        one_hot = {name: self._hot_entry(name) for name in self.categorical}
        entries = [
            (offsets[name] + index, value) for name, (index, value) in one_hot.items()
        ]
        return entries + [
            (F.lit(offsets[name]), column(f"{name}_imputed"))
            for name in self.continuous
        ]

    def one_hot_encode(self, indexed: DataFrame) -> DataFrame:
        """Add the vector `<name>_encoded` for each categorical column that has slots."""
        counts = {
            name: count
            for name in self.categorical
            if (count := self.slot_counts[name])
        }
        if not counts:
            return indexed
        if not self.names_slots:
            blocks = {
                f"{n}_encoded": sparse_vector(count, [self._hot_entry(n)])
                for n, count in counts.items()
            }
            return indexed.withColumns(blocks)
        # Map categories without a slot to the index after the last slot, which the encoder drops. The
        # block sizes come from the column metadata, so fitting the encoder does not scan the data.
        positions = {
            f"_{name}_position": F.least(column(f"{name}_indexed"), F.lit(count)).alias(
                f"_{name}_position",
                metadata={"ml_attr": {"type": "nominal", "num_vals": count + 1}},
            )
            for name, count in counts.items()
        }
        encoder_input = indexed.select("*", *positions.values())
        encoder = OneHotEncoder(
            inputCols=list(positions), outputCols=[f"{name}_encoded" for name in counts]
        )
        return encoder.fit(encoder_input).transform(encoder_input).drop(*positions)

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Add `features`: the one-hot blocks followed by the imputed continuous values."""
        if not self.names_slots:
            return encoded.withColumn(
                FEATURES_COL, sparse_vector(self.width, self.entries())
            )
        encoded_cols = [
            f"{name}_encoded" for name in self.categorical if self.slot_counts[name]
        ]
        imputed_cols = [f"{name}_imputed" for name in self.continuous]
        return VectorAssembler(
            inputCols=encoded_cols + imputed_cols, outputCol=FEATURES_COL
        ).transform(encoded)

    def _hot_entry(self, name: str) -> tuple[Column, Column]:
        count = self.slot_counts[name]
        index = F.coalesce(column(f"{name}_indexed"), F.lit(count))
        return index, (index < count).cast("double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assemble(self.one_hot_encode(self.index_and_impute(dataset)))

    def _saved_state(self, spark: SparkSession) -> tuple[dict, DataFrame]:
        settings = {
            "categorical": self.categorical,
            "fill_values": self.fill_values,
            "drop_last": self.drop_last,
            "unseen": self.unseen,
            "names_slots": self.names_slots,
        }
        return settings, self.vocabulary.entries

    @classmethod
    def _from_saved_state(cls, settings: dict, table: DataFrame) -> "FeatureEncoding":
        return cls(vocabulary=Codebook.from_entries(table), **settings)


def select_model_input(encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the training columns: `keep`, the label and the feature vector."""
    return encoded.select(*keep, LABEL, FEATURES_COL)


def vector_width(vector: Column) -> Column:
    """Return the size of a dense or sparse vector."""
    vector_struct = F.unwrap_udt(vector)
    return F.coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def explode_nonzero_slots(df: DataFrame, vector_col: str = FEATURES_COL) -> DataFrame:
    """Explode a dense or sparse vector into one row per non-zero `slot` and its `slot_value`."""
    other_cols = [column(name) for name in df.columns if name != vector_col]
    unwrapped = df.select(*other_cols, F.unwrap_udt(vector_col).alias("_vector"))
    entries = unwrapped.select(
        *other_cols,
        "_vector.indices",
        F.posexplode("_vector.values").alias("_position", "slot_value"),
    )
    slot = F.coalesce(F.get("indices", F.col("_position")), "_position").alias("slot")
    return entries.where(F.col("slot_value") != 0).select(
        *other_cols, slot, "slot_value"
    )


def _require_category_index(name: str) -> Column:
    message = F.concat(F.lit(f"Unseen category in {name}: "), category(column(name)))
    return F.coalesce(column(f"{name}_indexed"), F.raise_error(message))
