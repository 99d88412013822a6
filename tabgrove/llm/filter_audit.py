"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

A row's outcome under every order is determined by its *mask*, the bitmask of the filters it fails.
Each mask maps to one big integer that packs a counter for every outcome, order and step. Summing
these integers over a group of rows (a *part*) yields its full report, so the corpus is scanned once
rather than once per order.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.llm.corpus import sanitize_text
from tabgrove.runtime import materialize_to_parquet

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")

# Seven filters have 5,040 permutations and produce 35,280 output rows per part.
MAX_FILTERS = 7
_MAX_FLAGS = 63

# Each counter is a long plus two guard bytes. A row adds at most 5,040, so 2**63 rows cannot carry into the next one.
_COUNTER_DTYPE = np.dtype([("count", "<u8"), ("guard", "<u2")])


class PackedCounters:
    """Packs the audit counters for `n_filters` filters into big integers, one counter per metric, order and step.

    Bit i of a mask is set if the row fails filter i. Each of the next `n_losses` bits flags a
    category of rows whose removals are also counted as a separate metric.
    """

    def __init__(self, n_filters: int, n_losses: int = 0):
        self.orders = np.array(list(permutations(range(n_filters))))
        self.n_filters = n_filters
        self.n_losses = n_losses
        self._integers: dict[int, int] = {}

    def total(self, masks: Iterable[int], counts: Iterable[int]) -> int:
        """Sum the packed counters over all rows, given the row count for each mask."""
        return sum(
            count * self.of_mask(mask)
            for mask, count in zip(masks, counts, strict=True)
        )

    def of_mask(self, mask: int) -> int:
        """Return the packed counters for a single row with this mask."""
        if mask not in self._integers:
            counters = np.zeros(
                (len(OUTCOMES) + self.n_losses, *self.orders.shape), _COUNTER_DTYPE
            )
            counters["count"] = self._outcomes(mask)
            self._integers[mask] = int.from_bytes(counters.tobytes(), "little")
        return self._integers[mask]

    def unpack(self, total: int) -> np.ndarray:
        """Unpack a sum into counts indexed by metric, then by order and step. Raise if a count overflows a long."""
        n_metrics = len(OUTCOMES) + self.n_losses
        counters = np.frombuffer(
            total.to_bytes(
                n_metrics * self.orders.size * _COUNTER_DTYPE.itemsize, "little"
            ),
            _COUNTER_DTYPE,
        )
        if counters["guard"].any() or counters["count"].max() >= 2**63:
            raise OverflowError("A count of the audit does not fit in a long.")
        return counters["count"].astype(np.int64).reshape(n_metrics, -1)

    def _outcomes(self, mask: int) -> list[np.ndarray]:
        failures = mask >> self.orders & 1
        cumulative_failures = failures.cumsum(axis=1)
        removed = failures * (cumulative_failures == 1)
        is_only_failure = failures * (cumulative_failures[:, -1:] == 1)
        removals_by_filter = np.bincount(
            self.orders[removed == 1], minlength=self.n_filters
        )
        losses = [
            removed * (mask >> self.n_filters + loss_index & 1)
            for loss_index in range(self.n_losses)
        ]
        return [
            cumulative_failures == 0,
            removed,
            failures - removed,
            is_only_failure,
            removals_by_filter[self.orders],
            *losses,
        ]


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return filter outcome counts for each `part`, `filter_order` and 1-based `step`.

    `failure_conditions` maps each filter's single-character name to the condition under which a row
    fails it; `filter_order` concatenates these names. For the filter at each step:

    - `kept` counts the rows remaining after it, and `removed` the rows it drops;
    - `redundant` counts the rows that fail it but were already dropped, and `unique_fails` those that fail only it;
    - `shapley` is its `removed` summed over all orders; divide by the number of orders to get its Shapley value;
    - each column named in `loss_conditions` counts the removed rows that match its condition.

    If an integer `weight` is given, such as a word or token count, the report sums it instead of
    counting rows. A null weight is treated as 0, and a negative weight fails the job.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are all
    counted, and empty input produces empty output. Rows are pre-aggregated by mask before the
    shuffle, so each task receives one row per mask for a part, regardless of the part's size.
    """
    loss_conditions = loss_conditions or {}
    if not 1 <= len(failure_conditions) <= MAX_FILTERS or any(
        len(name) != 1 for name in failure_conditions
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character."
        )
    if len(failure_conditions) + len(loss_conditions) > _MAX_FLAGS:
        raise ValueError(
            f"There may be at most {_MAX_FLAGS} filters and losses together."
        )
    counters = PackedCounters(len(failure_conditions), len(loss_conditions))
    filter_names = list(failure_conditions)
    order_labels = [
        "".join(filter_names[index] for index in order)
        for order in counters.orders
        for _ in order
    ]
    steps = np.tile(
        np.arange(1, len(filter_names) + 1, dtype=np.int32), len(counters.orders)
    )
    metric_names = [*OUTCOMES, *loss_conditions]

    def build_report(mask_counts: pa.Table) -> pa.Table:
        total = counters.total(
            mask_counts["mask"].to_pylist(), mask_counts["count"].to_pylist()
        )
        columns = {
            "part": pa.repeat(mask_counts["part"][0], len(steps)),
            "filter_order": order_labels,
            "step": steps,
        }
        return pa.table(
            columns | dict(zip(metric_names, counters.unpack(total), strict=True))
        )

    mask = _to_bitmask([*failure_conditions.values(), *loss_conditions.values()]).alias(
        "mask"
    )
    row_weight = F.lit(1) if weight is None else _validate_weight(weight)
    row_masks = df.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        mask,
        row_weight.alias("amount"),
    )
    mask_counts = row_masks.groupBy("part", "mask").agg(F.sum("amount").alias("count"))
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"`{name}` long" for name in metric_names
    )
    return mask_counts.groupBy("part").applyInArrow(build_report, schema)


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the `cost` and `rank` (1 is cheapest) for each `part` and `filter_order` in an audit.

    All orders keep the same rows, but a filter only incurs cost for the rows that reach it. `costs`
    maps each filter to its cost per row, or per unit of the audit's weight; omitted filters cost 0.
    Ties are broken lexicographically by `filter_order`.
    """
    filter_name = F.substr("filter_order", "step", F.lit(1))
    input_counts = {
        name: F.sum(
            F.when(filter_name == name, F.col("kept") + F.col("removed")).otherwise(0)
        )
        for name in costs
    }
    cost = sum(
        (input_counts[name] * float(unit_cost) for name, unit_cost in costs.items()),
        F.lit(0.0),
    )
    # Each window partition has at most 5,040 rows, one per order.
    rank = F.row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    return (
        audit.groupBy("part", "filter_order")
        .agg(cost.alias("cost"))
        .withColumn("rank", rank)
    )


def quality_signals(documents: DataFrame, part: Column) -> DataFrame:
    """Return `doc_id`, `part` and common quality signals for each row, computed over its full text.

    The signals are `words` (split on ASCII whitespace), `distinct_words`, `code_points`, `capitals`
    (A-Z), `has_markup` (any of # $ % & * |) and `is_copy`, which is true if a row with a smaller id,
    in any part, has the same SHA-256 text hash. Null text is treated as empty. Null ids are excluded
    from this comparison, and rows with the same id do not count as duplicates of each other.
    """
    text = F.col("text")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = documents.select(doc_id, part.alias("part"), sanitize_text().alias("text"))
    signals = texts.withColumn(
        "words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    ).select(
        "doc_id",
        "part",
        F.size("words").cast("long").alias("words"),
        F.size(F.array_distinct("words")).cast("long").alias("distinct_words"),
        F.length(text).cast("long").alias("code_points"),
        F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
        .cast("long")
        .alias("capitals"),
        text.rlike("[#$%&*|]").alias("has_markup"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    signals = materialize_to_parquet(signals, "quality-signals")
    # The join key includes doc_id so that a heavily duplicated text does not skew a single task.
    originals = signals.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    is_copy = F.col("doc_id").isNotNull() & F.col("is_original").isNull()
    joined = signals.join(originals.hint("merge"), ["doc_id", "digest"], "left")
    return joined.withColumn("is_copy", is_copy).drop("digest", "is_original")


def with_label_flags(
    df: DataFrame, labels: DataFrame, label_names: Sequence[str]
) -> DataFrame:
    """Add a boolean column per label, true if that label is 1 in any row of `labels` with the same `doc_id`."""
    flags = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in label_names)
    )
    return (
        df.drop(*label_names)
        .join(flags.hint("merge"), "doc_id", "left")
        .fillna(False, list(label_names))
    )


def _validate_weight(weight: Column) -> Column:
    """Reject negative weights, which would borrow from the adjacent counter in a packed sum."""
    error = F.raise_error(F.lit("Weights must not be negative."))
    return F.when(weight < 0, error).otherwise(
        F.coalesce(weight.cast("long"), F.lit(0))
    )


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    return sum(
        (
            F.when(condition, 1 << bit).otherwise(0).cast("long")
            for bit, condition in enumerate(conditions)
        ),
        F.lit(0),
    )
