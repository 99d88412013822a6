"""Boosting workflows: resumable training, early stopping and training with multiple settings.

Each accepts `features` as either column roles or the name of a dense or sparse vector column.
"""

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.functions.values import column
from tabgrove.models.boosting import TrainingSet, training_set
from tabgrove.models.nodes import NODE_SCHEMA, Node, collect_nodes
from tabgrove.models.rounds import BoostingRound
from tabgrove.models.settings import BoostingSettings
from tabgrove.models.sparse.boosting import VectorTrainingSet, vector_training_set
from tabgrove.models.trees import BoosterModel
from tabgrove.operators.encoding import FeatureEncoder
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import run_in_parallel, create_local_df
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.versions import VersionedFolder

_ROUND_SCHEMA = (
    "round_no int, run_no int, n bigint, log_loss double, settings string, "
    f"nodes array<struct<{NODE_SCHEMA}>>"
)


class ResumableBoosting:
    """Boosting that checkpoints completed rounds under `folder` and resumes after an interruption.

    The final model matches that of an uninterrupted run and is published to `models`. The encoding
    and bins are derived from the data, so resuming with different data or settings is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: ColumnRoles | str,
        settings: BoostingSettings = BoostingSettings(),
        save_every: int = 10,
    ):
        self.spark = spark
        self.features = features
        self.settings = settings
        self.save_every = save_every
        self.saves = VersionedFolder(spark, f"{folder}/rounds")
        self.models = ModelRegistry(spark, f"{folder}/model")

    def history(self) -> DataFrame:
        """Return the run number, row count and training loss of each checkpointed round."""
        return self._saved_rounds().select("round_no", "run_no", "n", "log_loss")

    def run(self, labelled_df: DataFrame, stop_after: int | None = None) -> None:
        """Train from the latest checkpoint through the final round, or through round `stop_after`."""
        fingerprint = json.dumps(
            asdict(self.settings)
            | {"rounds": None, "rows": self._checksum(labelled_df)}
        )
        runs = self._saved_rounds().select("run_no", "settings").distinct().collect()
        if any(run.settings != fingerprint for run in runs):
            raise ValueError(
                "The saved rounds were grown with other settings or on other rows."
            )
        run_no = max((run.run_no for run in runs), default=0) + 1
        nodes = (
            collect_nodes(
                self._saved_rounds().select(F.inline("nodes")), max_nodes=None
            )
            if runs
            else []
        )
        saved_model = self._model(nodes) if nodes else None
        last_round = min(stop_after or self.settings.rounds, self.settings.rounds)

        with _prepared(
            labelled_df, self.features, self.settings, start_from=saved_model
        ) as data:
            remaining_rounds = max(last_round - data.first_round + 1, 0)
            rounds = islice(
                data.boost(self.settings, measure_loss=True), remaining_rounds
            )
            while batch := list(islice(rounds, self.save_every)):
                new_nodes = data.nodes(batch)
                nodes = [*nodes, *new_nodes]
                rows = [
                    (
                        result.round_no,
                        run_no,
                        data.train_rows,
                        result.train_log_loss,
                        fingerprint,
                    )
                    + (
                        [
                            node._asdict()
                            for node in new_nodes
                            if node.tree_no == result.round_no
                        ],
                    )
                    for result in batch
                ]
                with self.saves.commit(f"to-round-{batch[-1].round_no}") as version:
                    rounds_df = create_local_df(self.spark, rows, _ROUND_SCHEMA)
                    rounds_df.coalesce(1).write.parquet(f"{version.path}/rounds")
        if last_round == self.settings.rounds:
            self.models.publish(self._model(nodes), "final")

    def _model(self, nodes: Sequence[Node]) -> BoosterModel:
        if isinstance(self.features, ColumnRoles):
            return BoosterModel(nodes, self.features, self.settings.missing)
        return BoosterModel.of_slots(
            nodes, self.features, missing=self.settings.missing
        )

    def _checksum(self, labelled_df: DataFrame) -> str:
        """Return an order-independent checksum of labels and features. JSON preserves which fields are null."""
        if isinstance(self.features, ColumnRoles):
            row_json = F.to_json(F.struct(LABEL, *map(column, self.features.features)))
        else:
            row_json = F.to_json(F.struct(LABEL, F.unwrap_udt(column(self.features))))
        count, hash_sum = labelled_df.agg(
            F.count("*"), F.sum(F.xxhash64(row_json).cast("decimal(38,0)"))
        ).first()
        return f"{count}:{hash_sum}"

    def _saved_rounds(self) -> DataFrame:
        return self.saves.read_parts(self.saves.versions(), "rounds", _ROUND_SCHEMA)


class EarlyStoppingResult(NamedTuple):
    """All completed rounds, and the model truncated at the best round."""

    rounds: list[BoostingRound]
    best_round: int
    watch_rows: int
    model: BoosterModel

    def trace(self, spark: SparkSession) -> DataFrame:
        """Return each round's training and validation losses, flagging the best round."""
        return create_local_df(
            spark,
            [
                (
                    r.round_no,
                    self.watch_rows,
                    r.train_log_loss,
                    r.watch_log_loss,
                    r.round_no == self.best_round,
                )
                for r in self.rounds
            ],
            "round_no int, watch_n bigint, train_log_loss double, watch_log_loss double, is_best boolean",
        )


def boost_with_early_stopping(
    labelled_df: DataFrame,
    features: ColumnRoles | str,
    is_validation: Column,
    settings: BoostingSettings = BoostingSettings(),
    patience: int = 10,
) -> EarlyStoppingResult:
    """Train until the loss on the held-out `is_validation` rows has not improved for `patience` rounds.

    If there are no validation rows, all rounds are run and the last is treated as the best.
    """
    with _prepared(labelled_df, features, settings, is_validation) as data:
        rounds, best = [], None
        for latest in data.boost(settings, measure_loss=True):
            rounds.append(latest)
            if (
                best is None
                or not data.watch_rows
                or latest.watch_log_loss < best.watch_log_loss
            ):
                best = latest
            if latest.round_no - best.round_no >= patience:
                break
        return EarlyStoppingResult(
            rounds, best.round_no, data.watch_rows, data.model(rounds[: best.round_no])
        )


def boost_candidates(
    labelled_df: DataFrame,
    features: ColumnRoles | str,
    candidates: Sequence[BoostingSettings],
) -> list[BoosterModel]:
    """Train one model per candidate configuration in parallel, sharing the cached binned data."""
    if len({(settings.missing, settings.max_bins) for settings in candidates}) != 1:
        raise ValueError("The candidates must agree on missing and max_bins.")
    with _prepared(labelled_df, features, candidates[0]) as data:
        return run_in_parallel(
            labelled_df.sparkSession,
            lambda settings: data.model(list(data.boost(settings))),
            candidates,
        )


def _prepared(
    labelled_df: DataFrame,
    features: ColumnRoles | str,
    settings: BoostingSettings,
    is_validation: Column | None = None,
    start_from: BoosterModel | None = None,
) -> AbstractContextManager[TrainingSet | VectorTrainingSet]:
    if not isinstance(features, ColumnRoles):
        return vector_training_set(
            labelled_df, features, settings, is_validation, start_from
        )
    encoding = FeatureEncoder(features).fit(
        labelled_df if is_validation is None else labelled_df.where(~is_validation)
    )
    return training_set(labelled_df, encoding, settings, is_validation, start_from)
