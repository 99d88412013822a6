"""Jobs that train gradient-boosted trees on the labelled records."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.models import runs
from tabgrove.models.boosting import BoostedTrees, training_set
from tabgrove.models.diagnostics import loss_by_round
from tabgrove.models.settings import BoostingSettings
from tabgrove.operators.encoding import FeatureEncoder
from tabgrove.operators.evaluation import evaluate_models
from tabgrove.operators.splitting import is_train, split
from tabgrove.plans.inputs import BOOSTER, RECORD_KEY, load_labelled_records
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import create_local_df, repartition_if_needed, new_work_dir
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.versions import write_snapshot

SEARCHED_DEPTHS = (4, 10)
SEARCHED_RATES = (0.1, 0.3)
UNWATCHED_SHARE = 0.9
FIRST_RUN_ROUNDS = 50

# No row or column subsampling and no binning, so the trees depend only on the data.
EXACT = BoostingSettings(row_share=1.0, columns_per_tree=1.0, max_bins=None)


def boosting_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its train/test assignment, and the booster's scores for the test rows."""
    train_df, test_df = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    scored_df = (
        BoostedTrees(CENSUS_ROLES)
        .fit(train_df)
        .transform(repartition_if_needed(test_df))
        .withColumn("side", F.lit("test"))
    )
    unscored_df = train_df.select(*RECORD_KEY, LABEL, F.lit("train").alias("side"))
    return scored_df.select(
        *unscored_df.columns, "margin", "p1", "prediction"
    ).unionByName(unscored_df, allowMissingColumns=True)


def boosting_model_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the booster on all records and write it as a node table."""
    nodes_df = (
        BoostedTrees(CENSUS_ROLES)
        .fit(load_labelled_records(spark, data_dir))
        .to_table(spark)
    )
    return write_snapshot(
        nodes_df.coalesce(1), folder or new_work_dir(spark, "booster-nodes")
    )


def boosting_resume_after_stop(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the booster in two runs that share only the checkpoint folder, and return the training loss history."""
    folder = folder or new_work_dir(spark, "resumable-booster")
    records_df = load_labelled_records(spark, data_dir)
    runs.ResumableBoosting(spark, folder, CENSUS_ROLES).run(
        records_df, stop_after=FIRST_RUN_ROUNDS
    )
    resumed_run = runs.ResumableBoosting(spark, folder, CENSUS_ROLES)
    resumed_run.run(records_df)
    return resumed_run.history()


def boosting_early_stopping(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on 90% of the records with early stopping on the other 10%, and publish the best model."""
    is_validation = ~is_train(RECORD_KEY, UNWATCHED_SHARE)
    run = runs.boost_with_early_stopping(
        load_labelled_records(spark, data_dir), CENSUS_ROLES, is_validation
    )
    ModelRegistry(spark, folder or new_work_dir(spark, "models")).publish(
        run.model, BOOSTER
    )
    return run.trace(spark)


def boosting_parameter_search(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Grid search max depth and learning rate on one split, and publish the model with the lowest log-loss."""
    train_df, test_df = split(load_labelled_records(spark, data_dir), RECORD_KEY)
    param_grid = {
        f"depth-{d}-rate-{r}": (d, r)
        for d, r in product(SEARCHED_DEPTHS, SEARCHED_RATES)
    }
    candidates = [
        BoostingSettings(max_depth=depth, rate=rate)
        for depth, rate in param_grid.values()
    ]
    models = dict(
        zip(param_grid, runs.boost_candidates(train_df, CENSUS_ROLES, candidates))
    )
    reports = evaluate_models(models, repartition_if_needed(test_df)).collect()
    best_name = min(
        reports, key=lambda r: (r.log_loss or 0.0, param_grid[r.model])
    ).model
    ModelRegistry(spark, folder or new_work_dir(spark, "models")).publish(
        models[best_name], best_name
    )
    return create_local_df(
        spark,
        [
            (
                *param_grid[r.model],
                r.n,
                r.accuracy,
                r.majority_baseline,
                r.log_loss,
                r.model == best_name,
            )
            for r in reports
        ],
        "max_depth int, rate double, n bigint, accuracy double, majority_baseline double, "
        "log_loss double, is_best boolean",
    )


def boosting_first_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the booster's first tree with exact splits over all features, and return its nodes for inspection.

    Every category is a split candidate, and ties between categories are broken by code point order.
    """
    records_df = load_labelled_records(spark, data_dir)
    encoding = FeatureEncoder(CENSUS_ROLES, by_frequency=False, drop_last=False).fit(
        records_df
    )
    settings = replace(EXACT, rounds=1)
    with training_set(records_df, encoding, settings) as train_set:
        [first_tree] = train_set.boost(settings)
        nodes = train_set.nodes([first_tree])
    rows = []
    for raw_node, node in zip(first_tree.nodes, nodes):
        split_rule = (
            (node.threshold, node.missing_left)
            if node.feature in CENSUS_ROLES.continuous
            else (None, None)
        )
        rows.append(
            (
                node.node_no,
                raw_node.rows,
                node.node_value,
                node.feature,
                node.category,
                *split_rule,
            )
        )
    return create_local_df(
        spark,
        rows,
        "node_no int, n_rows bigint, node_value double, feature string, category string, "
        "threshold double, missing_left boolean",
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost 100 exact decision stumps on the continuous features, and return each round's split and loss."""
    records_df = load_labelled_records(spark, data_dir)
    encoding = FeatureEncoder(ColumnRoles(continuous=CENSUS_ROLES.continuous)).fit(
        records_df
    )
    settings = replace(EXACT, max_depth=1, relative_ties=True)
    with training_set(records_df, encoding, settings) as train_set:
        model = train_set.model(list(train_set.boost(settings)))
    losses = dict(
        loss_by_round(model, repartition_if_needed(records_df))
        .select("tree_no", "log_loss")
        .collect()
    )
    rows = []
    for root in (node for node in model.nodes if node.node_no == 1):
        split_rule = (
            (root.threshold, root.missing_left) if root.feature else (None, None)
        )
        rows.append((root.tree_no, root.feature, *split_rule, losses.get(root.tree_no)))
    return create_local_df(
        spark,
        rows,
        "round_no int, feature string, threshold double, missing_left boolean, log_loss double",
    )
