import numpy as np
import pandas as pd
import pytest

from loupe.operators import metrics
from tests.helpers import (
    NAN,
    assert_same_rows,
    from_pandas,
    collect_sorted_rows,
    table,
    to_pandas,
)


def test_binary_metrics_match_known_values(spark):
    data = (
        [(0, 0)] * 40
        + [(0, 1)] * 2
        + [(1, 0)] * 2
        + [(1, 1)] * 70
        + [(None, 1), (1, None)]
    )
    result = metrics.binary_metrics(
        table(spark, "y int, p int", *data), "y", "p"
    ).first()
    assert tuple(result) == pytest.approx(
        (70, 2, 2, 40, 110 / 114, 70 / 72, 70 / 72, 70 / 72)
    )


def test_class_with_no_predictions_scores_zero(spark):
    predictions_df = table(
        spark, "y bigint, p int", (0, 0), (0, 0), (1, 0), (7, 0), (None, 1)
    )
    confusion_df = metrics.confusion_matrix(predictions_df, "y", "p", [0, 1, 2])
    assert [n for _, _, n in collect_sorted_rows(confusion_df)] == [
        2,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    expected = [
        ("a", 2 / 3, 1.0, 0.8, 2),
        ("b", 0.0, 0.0, 0.0, 1),
        ("c", 0.0, 0.0, 0.0, 0),
        ("accuracy", 2 / 3, 2 / 3, 2 / 3, 3),
        ("macro avg", 2 / 9, 1 / 3, 0.8 / 3, 3),
        ("weighted avg", 4 / 9, 2 / 3, 1.6 / 3, 3),
    ]
    assert_same_rows(
        metrics.classification_report(confusion_df, dict(enumerate("abc"))), expected
    )


def test_roc_auc_matches_pairwise_definition_and_area_under_curve(spark, as_if_large):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 400)
    scores = (rng.normal(size=400) + labels).round(2)
    df = from_pandas(spark, pd.DataFrame({"y": [*labels, 1], "s": [*scores, NAN]}))
    expected_auc = (
        np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
    ) / 2
    assert metrics.roc_auc(df, "y", "s").first().roc_auc == pytest.approx(expected_auc)
    curve = to_pandas(metrics.roc_curve(df, "y", "s"), "point")
    assert curve["point"].tolist() == list(range(len(curve))) and len(curve) < len(
        set(scores)
    )
    assert np.trapezoid(curve["tpr"], curve["fpr"]) == pytest.approx(expected_auc)


def test_single_class_gives_null_auc_and_empty_roc_curve(spark):
    df = table(spark, "y int, s double", (1, 0.2), (1, 0.4))
    assert metrics.roc_auc(df, "y", "s").first().roc_auc is None
    assert metrics.roc_curve(df, "y", "s").count() == 0


def test_regression_metrics_handle_missing_values_and_constant_labels(spark):
    data = [
        ("a", 1, 2.0),
        ("a", 3, 0.0),
        ("a", 5, NAN),
        ("flat", 2, 1.0),
        ("flat", 2, 3.0),
        (None, 1, 1.0),
    ]
    result = metrics.regression_metrics(
        table(spark, "g string, y int, p double", *data), "y", "p", ["g"]
    )
    assert_same_rows(result, [("a", 2, 5**0.5, 2.0, -4.0), ("flat", 2, 1.0, 1.0, None)])


def test_evaluate_logits_averages_loss_and_accuracy_over_rows(spark):
    df = table(
        spark,
        "y int, logits array<double>",
        (0, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (1, [0.0, 1000.0]),
    )
    assert_same_rows(
        metrics.evaluate_logits(df, "y"), [(3, 2 * float(np.log(2)) / 3, 2 / 3)]
    )
