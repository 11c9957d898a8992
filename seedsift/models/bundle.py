"""A fitted model bundled with the preprocessing and metadata needed to classify new rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from seedsift.errors import NotFittedError
from seedsift.functions.sql import string_array, with_sql_columns
from seedsift.models.base import Model
from seedsift.models.registry import SPECS_BY_KEY, ModelSpec
from seedsift.operators.features import add_derived_features
from seedsift.operators.preprocessing import Preprocessor
from seedsift.sources import storage

MANIFEST_FILE = "bundle.json"
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class ModelBundle:
    spec: ModelSpec
    model: Model
    preprocessor: Preprocessor
    classes: tuple[str, ...]

    def classify(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        """Replace the unimputed feature columns with ``predicted_label`` and ``probabilities``."""
        preprocessed_df = self.preprocessor.model_input(df, self.spec.scaled)
        return self.decode(self.model.predict(preprocessed_df, key))

    def classify_measures(self, measurements_df: DataFrame, key: str) -> DataFrame:
        """Derive the model's features from the 16 raw measurements and classify each row."""
        return self.classify(
            add_derived_features(measurements_df, self.preprocessor.features), key
        )

    def decode(self, predictions_df: DataFrame) -> DataFrame:
        """Replace ``predicted_index`` with ``predicted_label``."""
        label_expr = f"{string_array(self.classes)}[predicted_index]"
        return with_sql_columns(predictions_df, {"predicted_label": label_expr}).drop(
            "predicted_index"
        )

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save the bundle and return its size in bytes. A partial save cannot be loaded."""
        storage.write_json(spark, f"{folder}/{MANIFEST_FILE}", {"complete": False})
        storage.write_json(spark, f"{folder}/{_MODEL_FILE}", self.model.save(folder))
        self.preprocessor.save(spark, folder)
        manifest = {
            "complete": True,
            "model_key": self.spec.key,
            "features": self.model.features,
            "classes": self.classes,
        }
        storage.write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest, indent=2)
        return storage.size_bytes(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        manifest = read_manifest(spark, folder)
        if manifest is None:
            raise NotFittedError(f"No complete model bundle in {folder}")
        spec = SPECS_BY_KEY[manifest["model_key"]]
        model_state = storage.read_json(spark, f"{folder}/{_MODEL_FILE}")
        model = spec.model_type.load(
            spark, folder, tuple(manifest["features"]), model_state
        )
        return cls(
            spec, model, Preprocessor.load(spark, folder), tuple(manifest["classes"])
        )


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return the bundle's manifest, or ``None`` if the bundle is missing or incomplete."""
    path = f"{folder}/{MANIFEST_FILE}"
    manifest = storage.read_json(spark, path) if storage.exists(spark, path) else {}
    return manifest if manifest.get("complete") else None
