"""K-nearest-neighbours classifier with votes weighted by inverse distance."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.sql import array, with_sql_columns
from seedsift.models.base import Learner, Model, TrainingSet, votes_to_predictions
from seedsift.operators.neighbors import CELL_ROWS, NeighborIndex, vote_weight
from seedsift.operators.points import assemble_points

# Searching only the regions within half the bounding radius still finds nearly all neighbours.
APPROXIMATE_REACH = 0.5


def predict_from_neighbors(neighbors_df: DataFrame, class_count: int) -> DataFrame:
    """Predict by weighted vote and drop ``neighbors``. Neighbour labels must be class indices."""
    votes = array(
        f"aggregate(neighbors, 0D, (sum, n) -> IF(n.label = {k}, sum + {vote_weight('n')}, sum))"
        for k in range(class_count)
    )
    return votes_to_predictions(
        with_sql_columns(neighbors_df, {"votes": votes}).drop("neighbors"), class_count
    )


@dataclass(frozen=True)
class NearestNeighborsModel(Model):
    """Fitted k-NN model, stored as a distributed table because it holds the training set."""

    index: NeighborIndex
    class_count: int
    reach: float

    def neighbors(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        return self.index.search(assemble_points(df, self.features), key, self.reach)

    def predict(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        return predict_from_neighbors(self.neighbors(df, key), self.class_count)

    def save(self, directory: str) -> dict:
        index_state = self.index.save(directory)
        return {
            "index": index_state,
            "class_count": self.class_count,
            "reach": self.reach,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, features: tuple[str, ...], state: dict
    ) -> Self:
        index = NeighborIndex.load(spark, directory, state["index"])
        return cls(features, index, state["class_count"], state["reach"])


@dataclass(frozen=True)
class NearestNeighbors(Learner):
    """K-nearest-neighbours learner. The search is exact unless ``reach`` is below 1."""

    neighbor_count: int = 7
    reach: float = 1.0
    cell_rows: int = CELL_ROWS

    def fit(self, data: TrainingSet) -> NearestNeighborsModel:
        index = NeighborIndex.build(
            data.rows,
            data.features,
            "row_id",
            "class_index",
            self.neighbor_count,
            self.cell_rows,
        )
        return NearestNeighborsModel(data.features, index, data.class_count, self.reach)
