"""Registry of the five classifiers compared in the experiments."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from seedsift.models.base import Learner, Model
from seedsift.models.boosting import BoostedTrees, BoostedTreesModel
from seedsift.models.forest import ForestModel, RandomForest
from seedsift.models.gaussian_nb import GaussianNB, GaussianNBModel
from seedsift.models.knn import NearestNeighbors, NearestNeighborsModel
from seedsift.models.logistic import LogisticModel, LogisticRegression


@dataclass(frozen=True)
class ModelSpec:
    """``scaled`` models take standardised features; ``iterative_loss`` models log a loss curve."""

    key: str
    name: str
    learner: Learner
    model_type: type[Model]
    scaled: bool = False
    iterative_loss: bool = False

    def tuned(self, **overrides) -> Self:
        """Return a copy of this spec with the given learner hyperparameters overridden."""
        return replace(self, learner=replace(self.learner, **overrides))


LOGISTIC = ModelSpec(
    "logistic_regression",
    "Logistic regression",
    LogisticRegression(),
    LogisticModel,
    scaled=True,
    iterative_loss=True,
)
KNN = ModelSpec(
    "knn", "Nearest neighbors", NearestNeighbors(), NearestNeighborsModel, scaled=True
)
FOREST = ModelSpec("random_forest", "Random forest", RandomForest(), ForestModel)
BOOSTING = ModelSpec(
    "boosted_trees",
    "Boosted trees",
    BoostedTrees(),
    BoostedTreesModel,
    iterative_loss=True,
)
NAIVE_BAYES = ModelSpec(
    "handmade_gnb", "Gaussian naive Bayes", GaussianNB(), GaussianNBModel
)

MODEL_SPECS = (LOGISTIC, KNN, FOREST, BOOSTING, NAIVE_BAYES)
SPECS_BY_KEY: Mapping[str, ModelSpec] = {spec.key: spec for spec in MODEL_SPECS}
