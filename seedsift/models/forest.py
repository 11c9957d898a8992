"""Random forest trained with Spark ML if it fits on the driver, else as distributed branches.

Spark ML keeps all trees on the driver and serializes them with every task. It is therefore much
faster to train in small batches of trees, and to score deep trees from arrays broadcast once.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.functions.draws import uniform
from seedsift.functions.sql import double
from seedsift.models.base import Learner, Model, TrainingSet, votes_to_predictions
from seedsift.models.branches import BranchForestModel, BranchGrower
from seedsift.operators.points import (
    assemble_points,
    from_matrix,
    map_points,
    to_matrix,
)
from seedsift.runtime import run_in_parallel, materialize, resolve_output_dir
from seedsift.schema import SEED
from seedsift.sources.tables import write_table

# A tree can have about one node per row, and Spark ML keeps several driver objects per node.
MAX_DRIVER_NODES = 1_000_000
# Each partition shuffles a histogram per active node, so smaller partitions cost more than they save.
_PARTITION_ROWS = 50_000
_SCORING_ROWS = 256


class _Nodes(NamedTuple):
    """All trees as flat node arrays. Leaves have feature -1, and their children index ``shares``."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        node_ids = table["node"].to_numpy()
        feature = table["feature"].to_numpy()
        tree_offsets = np.arange(len(table), dtype=np.int32) - node_ids
        children = to_matrix(table["children"]) + tree_offsets[:, None]
        children[feature < 0] = np.arange(np.count_nonzero(feature < 0))[:, None]
        probabilities = to_matrix(table["shares"].drop_null())
        return cls(
            np.flatnonzero(node_ids == 0),
            feature,
            table["threshold"].to_numpy(),
            children,
            probabilities,
        )

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Sum each row's leaf class probabilities over all trees."""
        row_nodes = self.roots.repeat(len(x))
        active_indices = np.flatnonzero(self.feature[row_nodes] >= 0)
        while len(active_indices):
            nodes = row_nodes[active_indices]
            goes_right = (
                x.take(active_indices % len(x) * x.shape[1] + self.feature[nodes])
                > self.threshold[nodes]
            )
            row_nodes[active_indices] = nodes = self.children.take(
                2 * nodes + goes_right
            )
            active_indices = active_indices[self.feature[nodes] >= 0]
        probabilities = self.shares[self.children[row_nodes, 0]]
        return probabilities.reshape(len(self.roots), len(x), -1).sum(
            axis=0, dtype=float
        )


@dataclass(frozen=True)
class ForestModel(Model):
    """A Spark ML forest stored as a node table. ``MAX_DRIVER_NODES`` bounds the broadcast size."""

    nodes: DataFrame
    class_count: int

    def predict(self, rows: DataFrame, key: str = "row_id") -> DataFrame:
        points_df = assemble_points(rows, self.features)
        broadcast_nodes = self._broadcast

        def predict_batch(x: np.ndarray) -> pa.Array:
            chunks = np.array_split(x, math.ceil(len(x) / _SCORING_ROWS))
            return from_matrix(
                np.concatenate([broadcast_nodes.value.votes(chunk) for chunk in chunks])
            )

        return votes_to_predictions(
            map_points(points_df, "votes", "array<double>", predict_batch),
            self.class_count,
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(
            _Nodes.of(self.nodes.toArrow())
        )

    def save(self, folder: str) -> dict:
        write_table(self.nodes, folder, "nodes")
        return {"class_count": self.class_count}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], saved: dict
    ) -> Model:
        if "edges" in saved:
            return BranchForestModel.load(spark, folder, features, saved)
        return cls(
            features, spark.read.parquet(f"{folder}/nodes"), saved["class_count"]
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest with bootstrap sampling, minimum leaf size 1 and sqrt(features) per split.

    Uses all training rows unless ``max_rows`` limits them to a uniform sample by row ID hash.
    """

    trees: int = 250
    depth: int = 30
    bins: int = 32
    max_rows: int | None = None
    batch_trees: int = 32
    seed: int = SEED

    def fit(self, data: TrainingSet) -> ForestModel | BranchForestModel:
        if self.max_rows is not None and self.max_rows < data.row_count:
            fraction = double(self.max_rows / data.row_count)
            sample_df = data.rows.filter(
                f"{uniform('row_id', self.seed, 'forest')} < {fraction}"
            )
            data = replace(data, rows=sample_df, row_count=self.max_rows)
        if self.trees * data.row_count <= MAX_DRIVER_NODES:
            return self._fit_with_spark_ml(data)
        tree_params = (len(data.features), data.class_count, self.depth, self.bins)
        return BranchGrower(*tree_params, self.seed).fit(data, self.trees)

    def _fit_with_spark_ml(self, data: TrainingSet) -> ForestModel:
        spark = data.rows.sparkSession
        train_df = self._examples(data)
        folder = resolve_output_dir(spark, None, "forest")

        def fit_batch(first_tree: int) -> str:
            estimator = RandomForestClassifier(
                numTrees=min(self.batch_trees, self.trees - first_tree),
                featureSubsetStrategy="sqrt",
                minInstancesPerNode=1,
                maxDepth=self.depth,
                maxBins=self.bins,
                seed=int(
                    np.random.default_rng([self.seed, first_tree]).integers(2**31)
                ),
            )
            estimator.fit(train_df).save(f"{folder}/{first_tree}")
            return f"{folder}/{first_tree}/data"

        model_df = spark.read.parquet(
            *run_in_parallel(spark, fit_batch, range(0, self.trees, self.batch_trees))
        )
        tree_id_expr = "int(split_part(_metadata.file_path, '/', -3)) + treeID AS tree"
        model_df = model_df.selectExpr(tree_id_expr, "nodeData.*", "nodeData.split.*")
        model_df = model_df.withColumn(
            "weight", F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
        )
        gains = dict(
            model_df.groupBy("featureIndex").agg(F.expr("sum(gain * weight)")).collect()
        )
        probabilities_expr = f"transform(slice(impurityStats, 1, {data.class_count}), n -> float(n / weight))"
        nodes_df = model_df.selectExpr(
            *("tree", "id AS node", "smallint(featureIndex) AS feature"),
            "nvl(get(leftCategoriesOrThreshold, 0), 0) AS threshold",
            "array(leftChild, rightChild) AS children",
            # A bootstrap sample of very few rows can be empty; its tree then contributes no votes.
            f"CASE WHEN weight = 0 THEN array_repeat(0F, {data.class_count})"
            f" WHEN leftChild < 0 THEN {probabilities_expr} END AS shares",
        )
        gains = np.array(
            [gains.get(feature, 0.0) for feature in range(len(data.features))]
        )
        return ForestModel(data.features, nodes_df, data.class_count, gains=gains)

    def _examples(self, data: TrainingSet) -> DataFrame:
        """Prepare training rows in a deterministic order, since Spark ML bootstraps by position."""
        partition_count = math.ceil(data.row_count / _PARTITION_ROWS)
        partitioned_df = assemble_points(data.rows, data.features).repartition(
            partition_count, "row_id"
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(data.class_count, 2)}
        }
        label_col = (
            F.col("class_index").cast("double").alias("label", metadata=label_metadata)
        )
        features_col = array_to_vector(F.col("point")).alias("features")
        return materialize(
            partitioned_df.sortWithinPartitions("row_id").select(
                label_col, features_col
            )
        )
