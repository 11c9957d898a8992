"""Shared schema constants: measures, features, classes and splits."""

# The 16 shape measures of a specimen, in column order.
MEASURES = (
    "area",
    "perimeter",
    "major_axis_length",
    "minor_axis_length",
    "aspect_ration",
    "eccentricity",
    "convex_area",
    "equiv_diameter",
    "extent",
    "solidity",
    "roundness",
    "compactness",
    "shape_factor1",
    "shape_factor2",
    "shape_factor3",
    "shape_factor4",
)
LABEL = "class_label"
RECORD_COLUMNS = (*MEASURES, LABEL)

# Expected input CSV header: the 16 measures, then the label. Spelling and case must match exactly.
CSV_HEADER = (
    "Area",
    "Perimeter",
    "MajorAxisLength",
    "MinorAxisLength",
    "AspectRation",
    "Eccentricity",
    "ConvexArea",
    "EquivDiameter",
    "Extent",
    "Solidity",
    "roundness",
    "Compactness",
    "ShapeFactor1",
    "ShapeFactor2",
    "ShapeFactor3",
    "ShapeFactor4",
    "Class",
)

# The seven valid classes, in alphabetical order.
CLASSES = ("BARBUNYA", "BOMBAY", "CALI", "DERMASON", "HOROZ", "SEKER", "SIRA")

# Identifier and metadata columns. These are passed through and never used as features.
PASSTHROUGH_COLUMNS = (
    "row_id",
    "measurement_id",
    "scan_id",
    "file_id",
    "lot_id",
    "scanned_at",
    "split",
    "copies",
    "class_index",
)

SPLITS = ("train", "val", "test")
IS_TRAIN = "split = 'train'"
IS_VAL = "split = 'val'"
IS_TEST = "split = 'test'"

SEED = 42
