"""Random forest forecasting. MLlib scores and saves the model, and trains it on smaller datasets."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import null_if_not_finite
from weirwatch.operators import trees
from weirwatch.operators.execution import caching
from weirwatch.operators.features import FEATURES, MIN_TRAINING_ROWS, TrainingProfile
from weirwatch.sources.folders import Folder, create_scratch_folder

MODEL_NAME = "random_forest"

# MLlib caches about 1 KB per training row, so larger training sets use :mod:`trees` instead.
LONG_HISTORY_ROWS = 250_000

_SAVED_TREE = "treeID int, metadata string, weights double"
_SAVED_NODE = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class TreeEnsemble(RandomForestRegressionModel):
    """An MLlib random forest model without per-tree Python wrappers.

    PySpark builds the wrappers as a side effect whenever a model is trained or loaded. For 200
    trees that takes longer than training itself, and individual trees are never accessed here.
    """

    trees = None

    @classmethod
    def load(cls, path: str) -> TreeEnsemble:
        return cls(RandomForestRegressionModel.read()._jread.load(path))

    @classmethod
    def of(
        cls, nodes_by_tree: list[list[tuple]], params: dict, folder: Folder
    ) -> TreeEnsemble:
        """Build a model by writing tree nodes to a new folder in MLlib format and loading it."""
        spark = folder.spark
        class_template = "org.apache.spark.ml.regression.{}RegressionModel"
        base_meta = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        tree_meta = {
            **base_meta,
            "class": class_template.format("DecisionTree"),
            "uid": "tree",
            "paramMap": {},
        }
        forest_meta = {
            **base_meta,
            "class": class_template.format("RandomForest"),
            "uid": "forest",
            "paramMap": params,
        }
        forest_meta |= {"numFeatures": len(FEATURES), "numTrees": len(nodes_by_tree)}
        (folder / "metadata" / "part-00000").write_json(forest_meta)
        tables = {
            "treesMetadata": (
                [
                    (tree_id, json.dumps(tree_meta), 1.0)
                    for tree_id in range(len(nodes_by_tree))
                ],
                _SAVED_TREE,
            ),
            "data": (
                [
                    (tree_id, node)
                    for tree_id, nodes in enumerate(nodes_by_tree)
                    for node in nodes
                ],
                _SAVED_NODE,
            ),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                (folder / name).path
            )
        return cls.load(folder.path)


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> TreeEnsemble:
        return TreeEnsemble(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, minimum training set size and partitioning.

    MLlib draws bootstrap samples per partition, so the partition count affects the model. It is
    ``partitions``, or more if a partition would exceed ``rows_per_partition``. The same rows and
    settings produce the same forest on any cluster.

    ``on_cells`` trades fidelity for speed on large datasets. Rows in the same bin for every
    feature are aggregated into one weighted cell, so the cost of growing the trees stops scaling
    with the row count. However, the bootstrap then samples whole cells instead of rows.
    """

    trees: int = 200
    seed: int = 42
    depth: int = 5
    bins: int = 32
    features_per_split: int = 3
    min_rows: int = MIN_TRAINING_ROWS
    partitions: int = 6
    rows_per_partition: int = 1_000_000
    on_cells: bool = False


@dataclass(frozen=True)
class Forest:
    """A trained random forest and the training profile used to scale its features."""

    model: TreeEnsemble
    profile: TrainingProfile

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        settings: ForestSettings = ForestSettings(),
        staging_folder: Folder | None = None,
    ) -> Forest | None:
        """Train on all ``rows`` to predict ``value``, or return None if there are too few.

        For large datasets, trees are written to ``staging_folder``, by default a scratch folder.
        """
        profile = TrainingProfile.of(rows, settings.bins if settings.on_cells else 0)
        if profile.row_count < max(1, settings.min_rows):
            return None
        estimator = _ForestRegressor(
            featuresCol="_vector",
            labelCol="value",
            weightCol="weight",
            predictionCol="_output",
            numTrees=settings.trees,
            seed=settings.seed,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            featureSubsetStrategy=str(settings.features_per_split),
        )
        is_large = profile.row_count > LONG_HISTORY_ROWS and not settings.on_cells
        if is_large and 0 < settings.depth <= trees.MAX_DEPTH:
            params = {
                param.name: value
                for param, value in estimator.extractParamMap().items()
            }
            folder = (
                (staging_folder or create_scratch_folder(rows.sparkSession, "forest"))
                / "trees"
                / estimator.uid
            )
            return cls(
                TreeEnsemble.of(_train_trees(rows, profile, settings), params, folder),
                profile,
            )
        return cls(
            estimator.fit(
                _with_feature_vector(
                    _prepare_training_examples(rows, profile, settings), profile
                )
            ),
            profile,
        )

    def predict(self, rows: DataFrame, name: str = "predicted_value") -> DataFrame:
        """Add predictions clamped to the label range, which averaging can slightly exceed."""
        label_min = F.lit(self.profile.label_min)
        label_max = F.lit(self.profile.label_max)
        scored_df = self.model.transform(_with_feature_vector(rows, self.profile))
        prediction = F.least(F.greatest("_output", label_min), label_max)
        return scored_df.withColumn(name, prediction).drop("_vector", "_output")


def _prepare_training_examples(
    rows: DataFrame, profile: TrainingProfile, settings: ForestSettings
) -> DataFrame:
    """Hash-partition and sort weighted rows or cells so that task retries sample identically."""
    if settings.on_cells:
        label = F.coalesce(null_if_not_finite(F.avg("value")), F.max("value")).alias(
            "value"
        )
        cells = rows.withColumns(profile.binned()).groupBy(*FEATURES)
        examples_df = cells.agg(label, F.count("*").alias("weight"))
        num_partitions = settings.partitions
    else:
        examples_df = rows.withColumn("weight", F.lit(1))
        num_partitions = _num_partitions(profile, settings)
    partitioned_df = examples_df.repartition(
        num_partitions, F.xxhash64(*_content_columns(examples_df))
    )
    return partitioned_df.sortWithinPartitions(*FEATURES, "value")


def _num_partitions(profile: TrainingProfile, settings: ForestSettings) -> int:
    return max(
        settings.partitions, math.ceil(profile.row_count / settings.rows_per_partition)
    )


def _content_columns(rows: DataFrame) -> list[str]:
    """Return columns to hash. Row keys prevent skew and correlated sampling of equal readings."""
    return [
        *FEATURES,
        "value",
        *(key for key in ("id", "msg_no") if key in rows.columns),
    ]


def _train_trees(
    rows: DataFrame, profile: TrainingProfile, settings: ForestSettings
) -> list[list]:
    """Train on a large dataset and return nodes per tree. Labels are scaled to avoid overflow."""
    unit = max(abs(profile.label_min), abs(profile.label_max)) or 1.0
    examples_df = rows.select(
        F.xxhash64(F.lit(settings.seed), *_content_columns(rows)).alias("key"),
        (F.col("value") / unit).alias("label"),
        *(
            feature.alias(name)
            for name, feature in _scaled_feature_columns(profile).items()
        ),
    )
    cells_df, grid = trees.bin_and_partition(
        examples_df, settings.bins, _num_partitions(profile, settings)
    )
    hyperparams = settings.trees, settings.depth, settings.features_per_split
    with caching() as persist:
        splits_by_tree = trees.grow_trees(
            persist(cells_df), grid, *hyperparams, settings.seed
        )
    return [_to_mllib_nodes(splits, grid, unit) for splits in splits_by_tree]


def _to_mllib_nodes(
    splits: dict[int, dict], grid: trees.BinGrid, unit: float
) -> list[tuple]:
    """Convert a tree to MLlib nodes in preorder. Variances are NaN, as splits do not need them."""

    def build_subtree(
        heap_index: int, node_id: int, count: float, label_sum: float
    ) -> list[tuple]:
        stats = [count, label_sum * unit, math.nan]
        node_fields = (
            node_id,
            label_sum / max(count, 1) * unit,
            math.nan,
            stats,
            int(count),
        )
        if not (split := splits.get(heap_index)) or not split["gain"]:
            return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
        left = build_subtree(
            2 * heap_index, node_id + 1, split["left_count"], split["left_sum"]
        )
        right_id = node_id + 1 + len(left)
        right = build_subtree(
            2 * heap_index + 1, right_id, split["right_count"], split["right_sum"]
        )
        split_data = (
            split["feature"],
            [float(grid.edges[split["feature"]][split["bin"]])],
            -1,
        )
        return [
            (
                *node_fields,
                split["gain"] * unit * unit,
                node_id + 1,
                right_id,
                split_data,
            ),
            *left,
            *right,
        ]

    root = splits[1]
    return build_subtree(
        1,
        0,
        *(root[f"left_{stat}"] + root[f"right_{stat}"] for stat in ("count", "sum")),
    )


def _round_stats(stats: dict[str, float]) -> dict[str, float]:
    """Round to six significant digits, as summation order could otherwise flip a split decision."""
    return {name: float(f"{value:.6g}") for name, value in stats.items()}


def _scaled_feature_columns(profile: TrainingProfile) -> dict[str, Column]:
    profile = replace(
        profile, means=_round_stats(profile.means), scales=_round_stats(profile.scales)
    )
    # One extreme outlier can overflow a feature's scale. That feature then carries no information.
    return {
        name: F.coalesce(null_if_not_finite(z), F.lit(0.0))
        for name, z in profile.standardised().items()
    }


def _with_feature_vector(rows: DataFrame, profile: TrainingProfile) -> DataFrame:
    scaled_cols = _scaled_feature_columns(profile)
    assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="_vector")
    return assembler.transform(rows.withColumns(scaled_cols)).drop(*scaled_cols)
