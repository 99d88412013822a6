"""Apply corrections, withdrawals and label verifications to previously ingested forms.

Messages may be duplicated or arrive out of order. The result depends only on their content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import binary_label
from tabgrove.operators.grouping import get_latest_per_key
from tabgrove.roles import LABEL, ColumnRoles

RECORD_ID = "record_id"
REVISION_ORDER = ("revision", "arrival_id")
CHECK_ORDER = ("checked_at", "check_id")


def is_withdrawn() -> Column:
    """Check whether an arrival withdraws its form, treating null as false."""
    return F.coalesce("withdrawn", F.lit(False))


def get_latest_arrivals(arrivals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest arrival for each record, including withdrawals, with `columns`."""
    valid_arrivals = arrivals.where(F.col(RECORD_ID).isNotNull()).select(
        RECORD_ID, *REVISION_ORDER, is_withdrawn().alias("withdrawn"), *columns
    )
    return get_latest_per_key(valid_arrivals, [RECORD_ID], REVISION_ORDER)


def get_active_forms(arrivals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from each form's latest arrival, excluding forms whose latest arrival is a withdrawal."""
    return (
        get_latest_arrivals(arrivals, columns)
        .where(~F.col("withdrawn"))
        .select(RECORD_ID, *columns)
    )


def get_labelled_checks(checks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the checks with a non-null record ID and target, with the target encoded as `label`."""
    target = F.col(roles.target)
    return checks.where(F.col(RECORD_ID).isNotNull() & target.isNotNull()).select(
        RECORD_ID, *CHECK_ORDER, binary_label(target, roles.negative).alias(LABEL)
    )


def get_verified_labels(checks: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the `label` from each record's latest labelled check."""
    return get_latest_per_key(
        get_labelled_checks(checks, roles), [RECORD_ID], CHECK_ORDER
    )


def get_verified_new_forms(
    arrivals: DataFrame,
    labels: DataFrame,
    existing_records: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return the active forms that are in `labels` but not in `existing_records`, with their `label`."""
    return (
        get_active_forms(arrivals, columns)
        .join(labels.select(RECORD_ID, LABEL), RECORD_ID)
        .join(existing_records.select(RECORD_ID), RECORD_ID, "left_anti")
    )


def upsert_arrivals(
    target_df: DataFrame, arrivals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert the latest arrivals into `target_df`, updating `columns` and inserting new records.

    `target_df` has the columns returned by `get_latest_arrivals`, with a null revision for records
    that have no arrivals yet. An arrival is applied only if it is newer. Withdrawn records are kept
    as tombstones so that a late-arriving older revision cannot restore them.
    """
    update_cols = [*REVISION_ORDER, "withdrawn", *columns]
    incoming = get_latest_arrivals(arrivals, columns).select(
        RECORD_ID, F.struct(*update_cols).alias("_new")
    )
    new_row = F.col("_new")
    is_newer = F.struct(
        *(new_row[name].alias(name) for name in REVISION_ORDER)
    ) > F.struct(*REVISION_ORDER)
    return (
        target_df.join(incoming, RECORD_ID, "full")
        .withColumns(
            {
                name: F.when(is_newer, new_row[name]).otherwise(F.col(name))
                for name in update_cols
            }
        )
        .drop("_new")
    )
