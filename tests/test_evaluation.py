"""Test classification metrics and reports against hand-computed values."""

import pytest
from doorstep.operators import evaluation
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, make_scored_df

MIXED_LABEL_SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.6),
    (1, 0.4),
    (0, 0.3),
    (1, 0.3),
    (0, 0.1),
]
EXPECTED_REPORT = """\
              precision    recall  f1-score   support

           0       0.50      0.67      0.57         3
           1       0.75      0.60      0.67         5

    accuracy                           0.62         8
   macro avg       0.62      0.63      0.62         8
weighted avg       0.66      0.62      0.63         8
"""


def test_confusion_matrix_includes_zero_counts_and_report_omits_absent_classes(spark):
    scored = make_scored_df(spark, lucky=[(1, 0.9)])
    assert_same_rows(
        evaluation.confusion_matrix(scored).drop("model"),
        [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 1)],
    )
    assert_same_rows(
        evaluation.classification_report(scored).drop("model"),
        [(name, 1, 1, 1, 1) for name in ("1", "accuracy", "macro avg", "weighted avg")],
    )


def test_f1_summary_uses_population_standard_deviation(spark):
    fold_scores = create_small_df(
        spark, [("a", 0.8), ("a", 1.0), ("b", 0.7)], "model string, f1 double"
    )
    assert_same_rows(
        evaluation.f1_summary(fold_scores),
        [("a", 2, 0.9, 0.1, 0.8, 1.0), ("b", 1, 0.7, 0.0, 0.7, 0.7)],
    )
