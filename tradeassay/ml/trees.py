"""Random forest and gradient-boosted tree classifiers trained on raw deal features.

Training and scoring use one row per deal, with no aggregation. Each categorical level gets its own
ordinal code, ordered by positive rate, and the trees split on those codes.
"""

import math
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tradeassay.functions.columns import flag, named, total
from tradeassay.ml.bins import compute_cut_points
from tradeassay.ml.boosting import BoostedTrees, boost
from tradeassay.ml.features import (
    explode_category_levels,
    has_all_features,
    with_level_codes,
)
from tradeassay.ml.forest import RandomForest, grow_forest
from tradeassay.ml.split import SEED
from tradeassay.scaling.staging import Staged, checkpointed, materialize
from tradeassay.session import get_rows_per_task
from tradeassay.sources import files, storage
from tradeassay.sources.schemas import DEAL_CATEGORICAL_COLUMNS, DEAL_NUMERIC_COLUMNS

FEATURES = (*DEAL_NUMERIC_COLUMNS, *DEAL_CATEGORICAL_COLUMNS)

# Below this many row visits per pass, a task's scheduling overhead exceeds its compute time.
_MIN_ROW_VISITS_PER_TASK = 30_000
_MODEL_FILES = {BoostedTrees: "boosted_trees.json", RandomForest: "random_forest.json"}


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Class weights are balanced by default.

    A split considers up to ``max_bins`` cut points per numeric feature and all categorical levels.
    """

    trees: int = 100
    depth: int = 10
    min_leaf_rows: int = 5
    max_bins: int = 256
    balanced: bool = True

    @property
    def trees_per_pass(self) -> int:
        """Number of trees trained per pass: all of them, as they are independent."""
        return self.trees


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. Each tree is trained on a random subsample of the rows.

    A split considers up to ``max_bins`` cut points per numeric feature and all categorical levels.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    max_bins: int = 512
    balanced: bool = False

    @property
    def trees_per_pass(self) -> int:
        """Number of trees trained per pass: one, as each tree corrects the previous ones."""
        return 1


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training deals and a lookup table from ``category`` and ``level`` to ``code``."""

    deals: DataFrame
    levels: Staged
    _stored: dict[int, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )
    _storing: Lock = field(default_factory=Lock, init=False, compare=False)

    @property
    def count(self) -> int:
        """Number of training deals."""
        return self.levels.figures["deals"] // len(DEAL_CATEGORICAL_COLUMNS)

    def ordered(self, partitions: int) -> DataFrame:
        """Return features and labels, checkpointed once per partition count and shared by models.

        Sampling depends on partition and row position, so rows are partitioned and sorted by id.
        """
        with self._storing:
            if partitions not in self._stored:
                self._stored[partitions] = checkpointed(
                    _with_feature_values(self.deals, self.levels)
                    .repartition(partitions, "transaction_id")
                    .sortWithinPartitions("transaction_id")
                    .select(*_feature_columns(), "label")
                )
            return self._stored[partitions]


@dataclass(frozen=True)
class TreeClassifier:
    """A trained tree ensemble and the categorical levels seen in training.

    If trained on a single class, it has no trees and predicts the overall positive rate.
    Forests saved as MLlib pipelines by earlier versions can still be loaded and used for scoring.
    """

    levels: Staged
    model: RandomForest | BoostedTrees | PipelineModel | None = None

    def score(self, deals: DataFrame, probability: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1, or null if any feature is missing.

        An unseen categorical level is scored as the median-risk level of its category.
        """
        if self.model is None:
            scored_df = deals
            positive_prob = lit(_overall_positive_rate(self.levels))
        elif type(self.model) in _MODEL_FILES:
            scored_df = _with_feature_values(deals, self.levels)
            positive_prob = self.model.chance(_feature_columns())
        else:
            # MLlib skips output columns with empty names. Passing params also makes it copy the model
            # without its training summary, which holds the session and cannot be serialized to tasks.
            (mllib_model,) = self.model.stages
            output_params = {
                mllib_model.rawPredictionCol: "",
                mllib_model.predictionCol: "",
            }
            output_params[mllib_model.probabilityCol] = "_chances"
            features_df = _with_feature_values(deals, self.levels).select(
                "*", _assemble_feature_vector(self.levels)
            )
            scored_df = mllib_model.transform(features_df, output_params)
            positive_prob = vector_to_array(col("_chances"))[1]
        input_cols = map(named, deals.columns)
        return scored_df.select(
            *input_cols, when(has_all_features(), positive_prob).alias(probability)
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances as fractions of total split gain; empty without trees."""
        if self.model is None:
            return {}
        if type(self.model) in _MODEL_FILES:
            importances = self.model.importances()
        else:
            importances = self.model.stages[-1].featureImportances.toArray().tolist()
        return dict(zip(FEATURES, importances, strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The levels are written last and act as the completion marker."""
        if self.is_saved(spark, path):
            raise FileExistsError(f"{path} already holds a classifier.")
        if file_name := _MODEL_FILES.get(type(self.model)):
            storage.write_text(spark, f"{path}/trees/{file_name}", self.model.to_json())
        elif self.model is not None:
            self.model.write().overwrite().save(f"{path}/trees")
        files.write_parquet(self.levels.frame, f"{path}/levels")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully written classifier."""
        return files.is_write_complete(spark, f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeClassifier":
        """Load a saved classifier."""
        levels = _stage_level_stats(
            spark.read.parquet(storage.require_path(spark, f"{path}/levels"))
        )
        if _overall_positive_rate(levels) in (0, 1):
            return cls(levels)
        for model_cls, file_name in _MODEL_FILES.items():
            if storage.exists(spark, model_path := f"{path}/trees/{file_name}"):
                return cls(
                    levels, model_cls.from_json(storage.read_text(spark, model_path))
                )
        return cls(levels, PipelineModel.load(f"{path}/trees"))


def build_training_set(deals: DataFrame, label_col: str) -> TrainingSet:
    """Build a training set from the deals with no missing features and a label of 0 or 1."""
    valid_df = deals.filter(has_all_features() & col(label_col).isin(0, 1))
    examples = valid_df.select(
        "transaction_id", *FEATURES, col(label_col).alias("label")
    )
    category_window = Window.partitionBy("category")
    risk_window = category_window.orderBy(col("positives") / col("deals"), "level")
    in_upper_half = 2 * F.sum("deals").over(risk_window) >= F.sum("deals").over(
        category_window
    )
    levels_df = (
        examples.select("label", explode_category_levels())
        .groupBy("category", "level")
        .agg(F.count("*").alias("deals"), F.sum("label").alias("positives"))
        .withColumns(
            {"code": row_number().over(risk_window) - 1, "in_upper_half": in_upper_half}
        )
    )
    return TrainingSet(examples, _stage_level_stats(levels_df))


def fit_trees(
    examples: TrainingSet,
    settings: Forest | Boosting,
    seed: int = SEED,
    core_share: float = 1.0,
) -> TreeClassifier:
    """Fit a tree ensemble on all examples. Deterministic for the same data, seed and cluster.

    When training models concurrently, give each a ``core_share``. Otherwise boosting's hundreds of
    short jobs each queue behind the other model's long-running tasks.
    """
    levels = examples.levels
    positive_rate = _overall_positive_rate(examples.levels)
    if positive_rate in (0, 1):
        return TreeClassifier(levels)

    class_weights = (
        (1 / (2 * (1 - positive_rate)), 1 / (2 * positive_rate))
        if settings.balanced
        else (1.0, 1.0)
    )
    weight = when(col("label") == 1, class_weights[1]).otherwise(class_weights[0])
    ordered_df = examples.ordered(_task_count(examples, settings, core_share))
    train_df = ordered_df.withColumn("weight", weight)
    num_bins = max(
        settings.max_bins, *(levels.figures[name] for name in DEAL_CATEGORICAL_COLUMNS)
    )
    col_names = [f"_{name}" for name in FEATURES]
    cut_points = dict(
        zip(
            col_names,
            compute_cut_points(train_df, col_names, examples.count, num_bins, seed),
            strict=True,
        )
    )
    if isinstance(settings, Boosting):
        learning_rate = settings.learning_rate
        subsample = settings.subsample
        train_fn = partial(
            boost, rounds=settings.trees, rate=learning_rate, subsample=subsample
        )
    else:
        train_fn = partial(
            grow_forest, trees=settings.trees, min_leaf_rows=settings.min_leaf_rows
        )
    common_kwargs = dict(
        depth=settings.depth, weights=class_weights, seed=seed, core_share=core_share
    )
    return TreeClassifier(levels, train_fn(train_df, cut_points, **common_kwargs))


def with_prediction(
    scored_df: DataFrame,
    prediction: str = "prediction",
    probability: str = "probability",
) -> DataFrame:
    """Add a prediction column: 1 if the probability exceeds 0.5, 0 if not, null if it is null."""
    positive_prob = col(probability)
    return scored_df.withColumn(
        prediction, when(positive_prob.isNotNull(), flag(positive_prob > 0.5))
    )


def _stage_level_stats(levels_df: DataFrame) -> Staged:
    """Materialize the levels with overall totals and per-category cardinality and median code."""
    metrics = {"deals": total("deals"), "positives": total("positives")}
    for name in DEAL_CATEGORICAL_COLUMNS:
        in_category = col("category") == name
        metrics[name] = count_if(in_category)
        metrics[f"{name}_median"] = F.min(
            when(in_category & col("in_upper_half"), col("code"))
        )
    return materialize(levels_df, **metrics)


def _overall_positive_rate(levels: Staged) -> float:
    return levels.figures["positives"] / max(levels.figures["deals"], 1)


def _with_feature_values(deals: DataFrame, levels: Staged) -> DataFrame:
    """Add the ``_feature_columns``: ``FEATURES`` with nulls imputed and categoricals encoded."""
    values = [zeroifnull(name) for name in DEAL_NUMERIC_COLUMNS]
    for name in DEAL_CATEGORICAL_COLUMNS:
        values.append(coalesce(f"{name}_code", lit(levels.figures[f"{name}_median"])))
    feature_cols = (
        value.alias(f"_{name}") for name, value in zip(FEATURES, values, strict=True)
    )
    packed_df = deals.select(*FEATURES, struct("*").alias("_deal"))
    return with_level_codes(packed_df, levels).select("_deal.*", *feature_cols)


def _feature_columns() -> list[Column]:
    return [col(f"_{name}") for name in FEATURES]


def _assemble_feature_vector(levels: Staged) -> Column:
    """Assemble ``_feature_columns`` into a ``_features`` vector, marking categoricals as nominal."""
    ml_attrs = {
        "numeric": [{"idx": idx} for idx in range(len(DEAL_NUMERIC_COLUMNS))],
        "nominal": [],
    }
    for name in DEAL_CATEGORICAL_COLUMNS:
        ml_attrs["nominal"].append(
            {"idx": FEATURES.index(name), "num_vals": levels.figures[name]}
        )
    return array_to_vector(array(*_feature_columns())).alias(
        "_features", metadata={"ml_attr": ml_attrs}
    )


def _task_count(
    examples: TrainingSet, settings: Forest | Boosting, core_share: float
) -> int:
    """Size the task count to the workload, exceeding the allotted cores only for large inputs."""
    spark = examples.deals.sparkSession
    row_count = examples.count
    max_useful_tasks = row_count * settings.trees_per_pass // _MIN_ROW_VISITS_PER_TASK
    min_tasks = math.ceil(row_count / get_rows_per_task(spark))
    return max(
        min(max_useful_tasks, int(core_share * spark.sparkContext.defaultParallelism)),
        min_tasks,
    )
