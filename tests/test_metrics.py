"""Check classification metrics against hand-computed values for three predictions."""

import pytest

from seedsift.operators import metrics
from seedsift.runtime import local_frame
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def cells(spark):
    rows = [("A", "A"), ("A", "B"), ("B", "B"), (None, "A"), ("B", None)]
    predictions_df = local_frame(
        spark, rows, "true_label string, predicted_label string"
    )
    return metrics.count_confusion_pairs(predictions_df, [])


def test_macro_scores_include_only_observed_labels(cells):
    scores = metrics.score(cells, []).select("row_count", *metrics.SCORES).first()
    assert scores == pytest.approx((3, 2 / 3, 2 / 3, 3 / 4, 3 / 4))


def test_confusion_matrix_includes_absent_classes(cells):
    matrix = metrics.confusion_matrix(cells, [], "ABC").collect()
    assert sorted(matrix) == [("A", 1, 1, 0), ("B", 0, 1, 0), ("C", 0, 0, 0)]


def test_class_report_averages_over_all_classes(cells):
    expected = [
        ("A", 1, 1 / 2, 2 / 3, 2),
        ("B", 1 / 2, 1, 2 / 3, 1),
        ("C", 0, 0, 0, 0),
        ("accuracy", 2 / 3, 2 / 3, 2 / 3, 3),
        ("macro avg", 1 / 2, 1 / 2, 4 / 9, 3),
        ("weighted avg", 5 / 6, 2 / 3, 2 / 3, 3),
    ]
    assert_same_rows(metrics.class_report(cells, [], "ABC").collect(), expected)
