"""Derive four geometric features from the raw measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seedsift.functions.numbers import finite_or_null, safe_divide
from seedsift.functions.sql import with_sql_columns
from seedsift.schema import MEASURES

_FORMULAS = {
    "convex_gap": finite_or_null("convex_area - area"),
    "axis_length_diff": finite_or_null("major_axis_length - minor_axis_length"),
    "area_convex_ratio": safe_divide("area", "convex_area"),
    "perimeter_diameter_ratio": safe_divide("perimeter", "equiv_diameter"),
}
DERIVED_FEATURES = tuple(_FORMULAS)
FEATURES = (*MEASURES, *DERIVED_FEATURES)


def add_derived_features(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the derived columns listed in ``features``. Input measures must be finite or null.

    This runs before imputation, so a feature with a null operand is imputed with its own median
    instead of being computed from the operand's median.
    """
    return with_sql_columns(
        df, {name: sql for name, sql in _FORMULAS.items() if name in features}
    )
