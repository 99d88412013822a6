"""Model serving jobs: scoring, explaining, refitting and retraining models as new forms arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions.values import timestamp_ntz_literal
from tabgrove.models import attribution, dependence, diagnostics, refit
from tabgrove.models.forest import RandomForest
from tabgrove.models.trees import ForestModel, TreeModel
from tabgrove.operators import revisions
from tabgrove.operators.cleaning import cast_numerics
from tabgrove.operators.evaluation import evaluate_models, with_probabilities
from tabgrove.plans.inputs import (
    BOOSTER,
    FOREST,
    RECORD_KEY,
    load_labelled_records,
    load_stored_booster,
    load_stored_forest,
)
from tabgrove.runtime import (
    create_local_df,
    repartition_if_needed,
    union_all,
    new_work_dir,
    materialize_to_parquet,
)
from tabgrove.sources.forms import CurrentScores, RecordTable
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.tables import read_table
from tabgrove.sources.versions import write_snapshot

LOADS = 3
CHALLENGE_FROM = datetime(2024, 5, 1)


def stored_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forest's votes, probabilities and prediction for every labelled record."""
    scored = load_stored_forest(spark, data_dir).transform(
        repartition_if_needed(load_labelled_records(spark, data_dir))
    )
    return scored.select(
        *RECORD_KEY, "votes", (1 - F.col("p1")).alias("p0"), "p1", "prediction"
    )


def stored_booster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored booster's margin, probability and prediction for every labelled record."""
    scored = load_stored_booster(spark, data_dir).transform(
        repartition_if_needed(load_labelled_records(spark, data_dir))
    )
    return scored.select(*RECORD_KEY, "margin", "p1", "prediction")


def explain_booster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's per-feature contributions to the stored booster's margin, and its top feature.

    Redelivered messages are deduplicated, and withdrawals are excluded.
    """
    arrivals = read_table(spark, data_dir, "census_arrivals").where(
        ~F.col("withdrawn").eqNullSafe(True)
    )
    forms = arrivals.select("arrival_id", *CENSUS_ROLES.features).distinct()
    return attribution.explain_margins(
        load_stored_booster(spark, data_dir), forms, keep=["arrival_id"]
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's partial dependence: the mean p1 with a feature fixed at each of its values.

    Categorical values are returned in `category` and continuous values in `number_value`.
    """
    records = load_labelled_records(spark, data_dir)
    number_value = F.col("value").cast("int").alias("number_value")
    return union_all(
        dependence.partial_dependence(model, records).select(
            F.lit(name).alias("model"),
            "feature",
            "category",
            number_value,
            "n",
            "mean_p1",
        )
        for name, model in _load_stored_models(spark, data_dir).items()
    )


def stored_models_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both stored models on the labelled records."""
    return evaluate_models(
        _load_stored_models(spark, data_dir),
        repartition_if_needed(load_labelled_records(spark, data_dir)),
    )


def booster_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored booster's loss after each boosting round, to show where it stops improving."""
    records = repartition_if_needed(load_labelled_records(spark, data_dir))
    return diagnostics.loss_by_round(load_stored_booster(spark, data_dir), records)


def booster_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the stored booster's loss when each feature is permuted."""
    model = load_stored_booster(spark, data_dir)
    records = load_labelled_records(spark, data_dir)
    return diagnostics.permutation_importance(
        model, records, CENSUS_ROLES, RECORD_KEY, model.tested_features()
    )


def booster_leaf_refit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refit the stored booster's leaf values on the labelled records and write the model as a node table."""
    model = load_stored_booster(spark, data_dir)
    leaves = refit.refit_leaves(model, load_labelled_records(spark, data_dir))
    refitted_nodes = refit.apply_refitted_leaves(model, leaves).to_table(spark)
    write_snapshot(
        refitted_nodes.coalesce(1), folder or new_work_dir(spark, "refitted-booster")
    )
    return create_local_df(
        spark, leaves, "tree_no int, node_no int, n_rows bigint, new_value double"
    )


def train_publish_and_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and publish the forest with its encoding, reload it from the registry, and score every arrival."""
    folder = folder or new_work_dir(spark, "published-forest")
    registry = ModelRegistry(spark, f"{folder}/models")
    registry.publish(
        RandomForest(CENSUS_ROLES).fit(load_labelled_records(spark, data_dir)), FOREST
    )

    arrivals = read_table(spark, data_dir, "census_arrivals")
    forms = repartition_if_needed(
        arrivals.select("arrival_id", "record_id", *CENSUS_ROLES.features)
    )
    scored = with_probabilities(registry.load().transform(forms))
    # Duplicate messages get the same score, so deduplicate after projecting to fewer columns.
    scores = scored.select("arrival_id", "record_id", "p1", "prediction").distinct()
    return write_snapshot(scores, f"{folder}/scores")


def merge_arrivals_into_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge new forms, corrections and withdrawals into a persisted copy of the records."""
    columns = ["district_id", *CENSUS_ROLES.features]
    records = read_table(spark, data_dir, "census_records")
    table = RecordTable(records, folder or new_work_dir(spark, "records"), columns)
    table.merge(read_table(spark, data_dir, "census_arrivals"))
    return table.read().select(
        *RECORD_KEY, "change", "arrival_id", *columns, CENSUS_ROLES.target
    )


def incremental_score_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest score for each form, processing new arrivals in three batches by received time."""
    folder = folder or new_work_dir(spark, "current-scores")
    score_table = CurrentScores(
        spark, folder, load_stored_forest(spark, data_dir), CENSUS_ROLES.features
    )
    score_table.catch_up(read_table(spark, data_dir, "census_arrivals"), LOADS)
    return score_table.read()


def retrain_and_challenge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain the forest with newly verified forms, and publish it if it outperforms the stored one.

    Both models are evaluated on a holdout set of forms collected on or after `CHALLENGE_FROM`. The
    stored forest remains the current model unless the retrained one has a lower log-loss.
    """
    records = load_labelled_records(spark, data_dir)
    forms = revisions.get_verified_new_forms(
        read_table(spark, data_dir, "census_arrivals"),
        revisions.get_verified_labels(
            read_table(spark, data_dir, "income_checks"), CENSUS_ROLES
        ),
        records,
        ["collected_at", *CENSUS_ROLES.features],
    )
    forms = materialize_to_parquet(
        cast_numerics(forms, CENSUS_ROLES.continuous), "verified-forms"
    )
    is_holdout = F.col("collected_at") >= timestamp_ntz_literal(CHALLENGE_FROM)
    train = records.unionByName(forms.where(~is_holdout).drop("collected_at"))
    models = {
        "stored": _load_forest_or_default(spark, data_dir),
        "retrained": RandomForest(CENSUS_ROLES).fit(train),
    }
    reports = {
        row.model: row
        for row in evaluate_models(
            models, repartition_if_needed(forms.where(is_holdout))
        ).collect()
    }
    stored_loss = reports["stored"].log_loss
    retrained_loss = reports["retrained"].log_loss
    winner = (
        "retrained"
        if None not in (stored_loss, retrained_loss) and retrained_loss < stored_loss
        else "stored"
    )
    ModelRegistry(spark, folder or new_work_dir(spark, "models")).publish(
        models[winner], winner
    )
    return create_local_df(
        spark,
        [
            (name, r.n, r.tp + r.fn, r.accuracy, r.log_loss, name == winner)
            for name, r in reports.items()
        ],
        "model string, n bigint, positives bigint, accuracy double, log_loss double, publish boolean",
    )


def _load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    return {
        FOREST: _load_forest_or_default(spark, data_dir),
        BOOSTER: load_stored_booster(spark, data_dir),
    }


def _load_forest_or_default(spark: SparkSession, data_dir: str) -> ForestModel:
    """Load the stored forest, or a constant p1 = 0.5 model if it has no trees, so it can always be evaluated."""
    forest = load_stored_forest(spark, data_dir)
    return forest if forest.trees else ForestModel.undecided(CENSUS_ROLES)
