"""Streaming jobs that retrain on verified incomes and score with the best model so far.

The two jobs share only a model registry. The retrainer publishes to it and the scorer checks it
before every micro-batch, so a new model is deployed without a restart.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.forest import RandomForest
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.operators import revisions
from tabgrove.operators.cleaning import cast_numerics
from tabgrove.operators.encoding import FeatureEncoder
from tabgrove.operators.evaluation import evaluate_models, with_probabilities
from tabgrove.operators.grouping import get_latest_per_key
from tabgrove.operators.revisions import CHECK_ORDER, RECORD_ID
from tabgrove.operators.splitting import split
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import cached, run_in_parallel, create_local_df
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.upserts import UpsertTable
from tabgrove.sources.versions import Version, VersionedFolder
from tabgrove.streaming.base import StreamJob, batch_tag, deduplicate_stream


class LiveScorer(StreamJob):
    """Scores each distinct arrival with the registry's current model, skipping withdrawals."""

    SCHEMA = (
        "arrival_id bigint, record_id bigint, model_version int, model string, p1 double, "
        "prediction double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: ColumnRoles,
        registry: ModelRegistry,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.roles = roles
        self.registry = registry
        self.batches = VersionedFolder(spark, self._path("scores"))
        self._in_service: tuple[Version, PipelineModel] | None = None

    def start(self, arrivals: DataFrame) -> list[StreamingQuery]:
        forms = arrivals.where(~revisions.is_withdrawn()).select(
            "arrival_id", RECORD_ID, *self.roles.features
        )
        return [
            self._on_each_batch(
                deduplicate_stream(forms, "arrival_id"), "scores", self._score
            )
        ]

    def scores(self) -> DataFrame:
        """Return the scores written so far, each with the model that produced it."""
        return self.batches.read_parts(self.batches.versions(), "rows", self.SCHEMA)

    def _score(self, forms: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        last_commit = self.batches.latest()
        if last_commit and last_commit.tag == tag:
            # Already committed, but the batch must still run to add its IDs to the deduplication state.
            forms.write.format("noop").mode("append").save()
            return
        current_version = self.registry.current()
        if self._in_service is None or self._in_service[0] != current_version:
            self._in_service = (current_version, self.registry.load(current_version))
        model_version, model = self._in_service
        scores = with_probabilities(model.transform(forms)).select(
            "arrival_id",
            RECORD_ID,
            F.lit(model_version.number).alias("model_version"),
            F.lit(model_version.tag).alias("model"),
            "p1",
            "prediction",
        )
        with self.batches.commit(tag) as output_version:
            scores.write.parquet(f"{output_version.path}/rows")


class Retrainer(StreamJob):
    """Collects verified labels and retrains both models whenever a label is added or corrected.

    If `min_growth` is set (e.g. 0.1), retraining waits until the label count has grown by that fraction.

    A fixed 20% of the verified forms is held out from training. The two new models and the current
    one are evaluated on this holdout set, and a new model is published only if it has the lowest
    log-loss. `records` holds the cleaned labelled records; `arrivals` returns all forms received so far.
    """

    TRAIN_SHARE = 0.8
    LABEL_SCHEMA = (
        "record_id bigint, checked_at timestamp_ntz, check_id bigint, label int"
    )
    CONTEST_SCHEMA = "verified_records bigint, model string, n bigint, accuracy double, log_loss double, won boolean"

    def __init__(
        self,
        records: DataFrame,
        arrivals: Callable[[], DataFrame],
        folder: str,
        roles: ColumnRoles,
        registry: ModelRegistry,
        interval: str | None = None,
        min_growth: float = 0.0,
        forest: ForestSettings = ForestSettings(),
        boosting: BoostingSettings = BoostingSettings(),
    ):
        super().__init__(records.sparkSession, folder, interval)
        self.records = records
        self.arrivals = arrivals
        self.roles = roles
        self.registry = registry
        self.min_growth = min_growth
        self.forest = forest
        self.boosting = boosting
        self.labels = UpsertTable(
            self.spark,
            self._path("labels"),
            self.LABEL_SCHEMA,
            [RECORD_ID],
            CHECK_ORDER,
        )
        self.held = VersionedFolder(self.spark, self._path("contests"))

    def start(self, income_checks: DataFrame) -> list[StreamingQuery]:
        """Start retraining. If the registry is empty, first publish a random forest trained on `records`."""
        if self.registry.current() is None:
            initial_model = RandomForest(self.roles, self.forest).fit(self.records)
            self.registry.publish(initial_model, "random_forest")
        checks = revisions.get_labelled_checks(income_checks, self.roles)
        return [self._on_each_batch(checks, "labels", self._take_in)]

    def contests(self) -> DataFrame:
        """Return the holdout metrics of each candidate model in every retraining run so far."""
        return self.held.read_parts(self.held.versions(), "rows", self.CONTEST_SCHEMA)

    def _take_in(self, checks: DataFrame, batch_id: int) -> None:
        self.labels.upsert(
            get_latest_per_key(checks, [RECORD_ID], CHECK_ORDER), batch_tag(batch_id)
        )
        labels = self.labels.read()
        last_run = self.held.latest()
        label_count, checksum = labels.agg(
            F.count("*"), F.bit_xor(F.xxhash64(RECORD_ID, LABEL))
        ).first()
        prev_label_count, _, prev_checksum = (
            last_run.tag if last_run else "0"
        ).partition("_")
        labels_changed = prev_checksum not in ("", str(checksum))
        if label_count > int(prev_label_count) * (1 + self.min_growth) or (
            labels_changed and not self.min_growth
        ):
            forms = revisions.get_verified_new_forms(
                self.arrivals(), labels, self.records, self.roles.features
            )
            with cached(cast_numerics(forms, self.roles.continuous)) as forms:
                self._hold_contest(forms, label_count, checksum)

    def _hold_contest(self, forms: DataFrame, label_count: int, checksum: int) -> None:
        """Retrain and publish the best model. Safe to retry: the published model then ties with its retrained copy."""
        new_train, holdout = split(forms, [RECORD_ID], self.TRAIN_SHARE)
        train = self.records.unionByName(new_train)
        encoding = FeatureEncoder(self.roles).fit(train)
        estimators = {
            "random_forest": RandomForest(self.roles, self.forest, encoding),
            "gradient_boosting": BoostedTrees(self.roles, self.boosting, encoding),
        }
        fitted_models = run_in_parallel(
            self.spark, lambda estimator: estimator.fit(train), estimators.values()
        )
        models = {
            "current": self.registry.load(),
            **dict(zip(estimators, fitted_models)),
        }
        reports = {row.model: row for row in evaluate_models(models, holdout).collect()}
        # Round the losses so that floating-point summation order cannot cause the current model to be replaced.
        best_name = min(
            models, key=lambda name: round(reports[name].log_loss or 0.0, 9)
        )
        if best_name != "current":
            self.registry.publish(models[best_name], best_name)
        rows = [
            (label_count, name, r.n, r.accuracy, r.log_loss, name == best_name)
            for name, r in reports.items()
        ]
        with self.held.commit(f"{label_count}_{checksum}") as version:
            create_local_df(self.spark, rows, self.CONTEST_SCHEMA).coalesce(
                1
            ).write.parquet(f"{version.path}/rows")
