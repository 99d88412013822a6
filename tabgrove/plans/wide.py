"""Jobs that train on wide, sparse vectors that include a district-by-occupation feature cross.

Pay for an occupation varies by district. One-hot encoding every pair, however rare, takes
thousands of slots, of which about a dozen are non-zero per record.
"""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES
from tabgrove.functions.values import feature_cross
from tabgrove.models.attribution import explain_slots
from tabgrove.models.boosting import BoostedTrees
from tabgrove.models.diagnostics import slot_permutation_importance
from tabgrove.models.forest import RandomForest
from tabgrove.models.runs import boost_with_early_stopping
from tabgrove.models.settings import ForestSettings
from tabgrove.models.slots import slot_name, slot_of
from tabgrove.models.trees import TreeModel
from tabgrove.models.tuning import Learner
from tabgrove.operators.encoding import (
    FEATURES_COL,
    FeatureEncoder,
    FeatureEncoding,
    select_model_input,
    vector_width,
)
from tabgrove.operators.evaluation import with_probabilities
from tabgrove.operators.splitting import is_train, split
from tabgrove.plans.boosters import EXACT, UNWATCHED_SHARE
from tabgrove.plans.comparison import evaluate_models
from tabgrove.plans.inputs import BOOSTER, FOREST, RECORD_KEY, load_labelled_records
from tabgrove.roles import LABEL
from tabgrove.runtime import (
    run_in_parallel,
    create_local_df,
    scratch_tables,
    repartition_if_needed,
    union_all,
    new_work_dir,
    materialize_to_parquet,
)
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.versions import write_snapshot

LOCAL_OCCUPATION = "local_occupation"
WIDE_CENSUS = replace(
    CENSUS_ROLES, categorical=(*CENSUS_ROLES.categorical, LOCAL_OCCUPATION)
)
FIRST_TREE = replace(EXACT, rounds=1)
SEGMENT_TREE = ForestSettings(
    trees=1, max_depth=8, max_bins=None, bootstrap=False, node_share=1, min_leaf_rows=20
)


def train_on_wide_vectors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a random forest and a booster on the wide vectors of 70% of the records, and score the rest.

    Returns one row per record and `model`. Rows whose `side` is `test` also have the raw scores and
    probabilities of both classes, and the prediction.
    """
    _, examples_df = build_wide_examples(spark, data_dir)
    train_df, test_df = split(
        write_snapshot(examples_df, folder or new_work_dir(spark, "wide-vectors")),
        RECORD_KEY,
    )

    def build_model_output(model_name: str, model: PipelineModel) -> DataFrame:
        common_cols = [
            *RECORD_KEY,
            F.lit(model_name).alias("model"),
            LABEL,
            vector_width(F.col(FEATURES_COL)).alias("width"),
        ]
        raw_score_cols = [
            vector_to_array(F.col("rawPrediction"))[label].alias(f"raw{label}")
            for label in (0, 1)
        ]
        scored_df = with_probabilities(model.transform(repartition_if_needed(test_df)))
        scored_df = scored_df.select(
            *common_cols,
            F.lit("test").alias("side"),
            *raw_score_cols,
            "p0",
            "p1",
            "prediction",
        )
        return scored_df.unionByName(
            train_df.select(*common_cols, F.lit("train").alias("side")),
            allowMissingColumns=True,
        )

    models = run_in_parallel(
        spark,
        lambda estimator: estimator.fit(train_df),
        [RandomForest(), BoostedTrees()],
    )
    return union_all(map(build_model_output, (FOREST, BOOSTER), models))


def wide_vector_first_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one boosting tree with exact splits and no subsampling, to show where `local_occupation` matters.

    Returns one row per node, with the `slot` it splits on and that slot's `feature` and `category`.
    """
    tree, split_slots = _fit_single_tree(
        BoostedTrees(settings=FIRST_TREE), *build_wide_examples(spark, data_dir)
    )
    rules = [
        (
            (*split_slots[n.feature], n.threshold, n.missing_left)
            if n.feature
            else (None,) * 5
        )
        for n in tree.nodes
    ]
    return create_local_df(
        spark,
        [
            (node.node_no, node.node_value, *rule)
            for node, rule in zip(tree.nodes, rules)
        ],
        "node_no int, node_value double, slot int, feature string, category string, threshold double, "
        "missing_left boolean",
    )


def wide_vector_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-record feature contributions for the tree from `wide_vector_first_tree`.

    Returns one row per record and `slot` on its decision path, with that slot's `feature` and
    `category` and its contribution (`part`) to the record's margin.
    """
    encoding, examples_df = build_wide_examples(spark, data_dir)
    examples_df = materialize_to_parquet(examples_df, "wide-vectors")
    [tree] = BoostedTrees(settings=FIRST_TREE).fit(examples_df).stages
    split_slots = _get_split_slots(tree, encoding)
    explained_df = explain_slots(tree, examples_df, RECORD_KEY)
    # With a plain `explode`, Spark would recompute each row's contributions in a second Python worker
    # just to check that `parts` is non-empty. The inner join drops the empty rows instead.
    contributions_df = explained_df.select(
        *RECORD_KEY, F.explode_outer("parts").alias("slot", "part")
    )
    # Safe to broadcast: a tree of depth 10 splits on at most 1,023 slots.
    slot_lookup_df = F.broadcast(
        create_local_df(
            spark, split_slots.values(), "slot int, feature string, category string"
        )
    )
    return contributions_df.join(slot_lookup_df, "slot").select(
        *RECORD_KEY, "slot", "feature", "category", "part"
    )


def wide_boosting_early_stopping(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a booster with early stopping on a 90/10 train/validation split and return both loss curves.

    The best model is published to the registry with its encoding.
    """
    encoding, examples_df = build_wide_examples(spark, data_dir)
    with scratch_tables(spark, "wide-vectors") as materialize:
        run = boost_with_early_stopping(
            materialize(examples_df),
            FEATURES_COL,
            ~is_train(RECORD_KEY, UNWATCHED_SHARE),
        )
    ModelRegistry(spark, folder or new_work_dir(spark, "models")).publish(
        PipelineModel([encoding, run.model]), BOOSTER
    )
    return run.trace(spark)


def wide_income_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the records by income with one Gini tree that considers every slot and has at least 20 rows per leaf.

    Returns one row per node, with its `high_income_share`, the `slot` it splits on and that slot's
    `feature` and `category`. Values at or below `threshold` go to the left child.
    """
    tree, split_slots = _fit_single_tree(
        RandomForest(settings=SEGMENT_TREE), *build_wide_examples(spark, data_dir)
    )
    rules = [
        (*split_slots[node.feature], node.threshold) if node.feature else (None,) * 4
        for node in tree.nodes
    ]
    return create_local_df(
        spark,
        [
            (node.node_no, node.node_value, *rule)
            for node, rule in zip(tree.nodes, rules)
        ],
        "node_no int, high_income_share double, slot int, feature string, category string, threshold double",
    )


def wide_forest_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for random forests that sample individual slots versus whole features at each node."""
    encoding, examples_df = build_wide_examples(spark, data_dir)
    train_df, test_df = split(
        materialize_to_parquet(examples_df, "wide-vectors"), RECORD_KEY
    )
    forest = RandomForest(feature_starts=list(encoding.first_slots.values()))
    sampling_modes = {"by_slot": False, "by_feature": True}
    models = run_in_parallel(
        spark,
        lambda by_feature: forest.fit(train_df, {forest.by_feature: by_feature}),
        sampling_modes.values(),
    )
    return evaluate_models(
        dict(zip(sampling_modes, models)), repartition_if_needed(test_df)
    )


def wide_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a booster's permutation importance on the test set, to check whether `local_occupation` adds value."""
    encoding, examples_df = build_wide_examples(spark, data_dir)
    train_df, test_df = split(
        materialize_to_parquet(examples_df, "wide-vectors"), RECORD_KEY
    )
    [booster] = BoostedTrees().fit(train_df).stages
    return slot_permutation_importance(
        booster, test_df, RECORD_KEY, encoding.slot_ranges
    )


def build_wide_examples(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureEncoding, DataFrame]:
    """Fit the encoding on all records and return it with their keys, labels and feature vectors."""
    records_df = load_labelled_records(spark, data_dir, keep=["district_id"])
    records_df = records_df.withColumn(
        LOCAL_OCCUPATION, feature_cross(F.col("district_id"), F.col("occupation"))
    )
    encoding = FeatureEncoder(WIDE_CENSUS, names_slots=False).fit(records_df)
    return encoding, select_model_input(
        encoding.transform(repartition_if_needed(records_df)), RECORD_KEY
    )


def _fit_single_tree(
    estimator: Learner, encoding: FeatureEncoding, examples_df: DataFrame
) -> tuple[TreeModel, dict[str, tuple]]:
    """Fit `estimator` and return its tree with the mapping from `_get_split_slots`."""
    with scratch_tables(examples_df.sparkSession, "wide-vectors") as materialize:
        [tree] = estimator.fit(materialize(examples_df)).stages
    return tree, _get_split_slots(tree, encoding)


def _get_split_slots(tree: TreeModel, encoding: FeatureEncoding) -> dict[str, tuple]:
    """Map the name of each slot that the tree splits on to `(slot, feature, category)`."""
    slot_metadata = encoding.meanings([slot_of(name) for name in tree.roles.features])
    return {
        slot_name(slot): (slot, *metadata) for slot, metadata in slot_metadata.items()
    }
