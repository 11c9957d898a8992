"""Prepare model input from raw labelled rows without data leakage."""

import logging
from collections import Counter
from dataclasses import dataclass, replace
from functools import partial
from operator import call
from typing import Self

from pyspark.sql import DataFrame

from seedsift.functions.sql import string_array, with_sql_columns
from seedsift.operators.cleaning import clean, drop_train_duplicates
from seedsift.operators.features import DERIVED_FEATURES, FEATURES, add_derived_features
from seedsift.operators.preprocessing import Preprocessor
from seedsift.runtime import run_in_parallel, resolve_output_dir
from seedsift.schema import CLASSES, IS_TRAIN, LABEL, MEASURES, SPLITS
from seedsift.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedSplits:
    """The cleaned splits and the preprocessing state fitted on the deduplicated train split.

    ``rows`` contains ``row_id``, ``split``, the features before imputation, the label and
    ``class_index``. It is written once as Parquet partitioned by split, so all models and variants
    share one cleaning pass, and each scan reads only the partition and columns it needs.
    """

    rows: DataFrame
    preprocessor: Preprocessor
    classes: tuple[str, ...]
    sizes: Counter[str]

    @classmethod
    def from_raw(cls, raw_df: DataFrame, scaling: bool = True) -> Self:
        """Clean the data, deduplicate the train split, derive features, and fit on train only."""
        deduplicated_df = drop_train_duplicates(clean(raw_df).drop("lot_id"))
        features_df = add_derived_features(deduplicated_df).select(
            "row_id", "split", *FEATURES, LABEL
        )
        features_df = write_table(
            features_df,
            resolve_output_dir(raw_df.sparkSession, None, "splits"),
            "rows",
            "split",
        )
        counts_df = (
            features_df.filter(features_df.split.isin(*SPLITS))
            .groupBy("split", LABEL)
            .count()
        )
        fit = partial(
            Preprocessor.fit, features_df.filter(IS_TRAIN), FEATURES, scaling=scaling
        )
        counts, preprocessor = run_in_parallel(
            raw_df.sparkSession, call, [counts_df.collect, fit]
        )
        classes = tuple(sorted(label for split, label, _ in counts if split == "train"))
        sizes = sum((Counter({split: count}) for split, _, count in counts), Counter())
        index_expr = (
            f"nullif(int(array_position({string_array(classes)}, {LABEL})), 0) - 1"
        )
        splits = cls(
            with_sql_columns(features_df, {"class_index": index_expr}),
            preprocessor,
            classes,
            sizes,
        )
        if splits.absent_classes:
            log.warning(
                "The train split lacks the classes %s", ", ".join(splits.absent_classes)
            )
        return splits

    @property
    def absent_classes(self) -> list[str]:
        """The valid classes missing from the train split, which no model can predict."""
        return [name for name in CLASSES if name not in self.classes]

    @property
    def engineered(self) -> bool:
        return self.preprocessor.features == FEATURES

    def without_derived_features(self) -> Self:
        """Return a copy that uses only the 16 base measures as features."""
        return replace(
            self,
            rows=self.rows.drop(*DERIVED_FEATURES),
            preprocessor=self.preprocessor.restricted_to(MEASURES),
        )
