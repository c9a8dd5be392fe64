"""Evaluation metrics for tables of labels and predictions, whether from a model or a human."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from loupe.functions.logits import argmax, cross_entropy
from loupe.functions.sql import (
    Scalar,
    to_columns,
    is_in,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.functions.text import map_labels
from loupe.operators.cleaning import complete_cases
from loupe.operators.ordering import RangeWindow, running_totals


def binary_counts(
    df: DataFrame,
    label: str,
    predicted: str,
    by: Sequence[str] = (),
    pos_label: Scalar = 1,
) -> DataFrame:
    """Return confusion counts as ``(by..., tp, fp, fn, tn)``, ignoring rows with a NULL label or prediction."""
    actual_pos, predicted_pos = (
        f"({quote_identifier(name)} = {literal(pos_label)})"
        for name in (label, predicted)
    )
    return df.groupBy(*quote_identifiers(by)).agg(
        *to_columns(
            f"count_if({actual_pos} AND {predicted_pos}) AS tp",
            f"count_if(NOT {actual_pos} AND {predicted_pos}) AS fp",
            f"count_if({actual_pos} AND NOT {predicted_pos}) AS fn",
            f"count_if(NOT {actual_pos} AND NOT {predicted_pos}) AS tn",
        )
    )


def add_binary_rates(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall`` and ``f1`` to :func:`binary_counts`; 0 where undefined."""
    return counts.selectExpr(
        "*",
        f"{_safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        *_class_metric_exprs(),
    )


def binary_metrics(
    df: DataFrame,
    label: str,
    predicted: str,
    by: Sequence[str] = (),
    pos_label: Scalar = 1,
) -> DataFrame:
    """Compute the confusion counts, accuracy, and the precision, recall and F1 of the ``pos_label`` class."""
    return add_binary_rates(binary_counts(df, label, predicted, by, pos_label))


def roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), pos_label: Scalar = 1
) -> DataFrame:
    """Return the exact ROC AUC as ``(by..., roc_auc)``. Ties count as half; the AUC is NULL if a class is absent."""
    auc_expr = "try_divide(sum(neg * (pos_before + pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
    cumulative_df = running_totals(
        _counts_by_threshold(df, label, score, by, pos_label),
        [desc("threshold")],
        ["pos"],
        by,
    )
    return cumulative_df.groupBy(*quote_identifiers(by)).agg(expr(auc_expr))


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), pos_label: Scalar = 1
) -> DataFrame:
    """Return the exact ROC curve as ``(by..., point, threshold, fpr, tpr)``, from point 0 at the origin to (1, 1).

    An intermediate threshold is dropped if the next one has the same positive and negative counts. A group
    that is missing either class produces no rows.
    """
    window = RangeWindow(
        _counts_by_threshold(df, label, score, by, pos_label), [desc("threshold")], by
    )
    cumulative_df = window.with_next(
        window.with_totals(window.rows, ["pos", "neg"]), ["pos", "neg"]
    )
    is_redundant = (
        "pos_before + neg_before > 0 AND pos <=> pos_next AND neg <=> neg_next"
    )
    points_df = cumulative_df.filter(
        f"pos_total > 0 AND neg_total > 0 AND NOT ({is_redundant})"
    )
    rate_exprs = (
        "(neg_before + neg) / neg_total AS fpr",
        "(pos_before + pos) / pos_total AS tpr",
    )
    numbered_df = window.with_row_id(
        points_df.selectExpr(
            "_range", *quote_identifiers(by), "threshold", *rate_exprs
        ),
        "point",
    )
    current_point = "struct(point, threshold, fpr, tpr)"
    origin = "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return numbered_df.selectExpr(
        *quote_identifiers(by),
        f"inline(IF(point = 1, array({origin}, {current_point}), array({current_point})))",
    )


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Return ``(actual, predicted, n)`` for every ordered pair of ``classes``, including zero counts."""
    filtered_df = df.filter(
        f"{is_in(quote_identifier(label), classes)} AND {is_in(quote_identifier(predicted), classes)}"
    )
    label_type = df.schema[label].dataType.simpleString()
    observed_df = filtered_df.selectExpr(
        f"{quote_identifier(label)} AS actual",
        f"CAST({quote_identifier(predicted)} AS {label_type}) AS predicted",
        "1L AS n",
    )
    explode_classes = f"explode(CAST(array({', '.join(map(literal, classes))}) AS array<{label_type}>))"
    zeros_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{explode_classes} AS actual"
    )
    zeros_df = zeros_df.selectExpr(
        "actual", f"{explode_classes} AS predicted", "0L AS n"
    )
    return (
        observed_df.union(zeros_df)
        .groupBy("actual", "predicted")
        .agg(expr("sum(n) AS n"))
    )


def classification_report(
    confusion_df: DataFrame, class_names: Mapping[Scalar, str]
) -> DataFrame:
    """Compute ``(class_name, precision, recall, f1, support)`` from a :func:`confusion_matrix`.

    Returns one row per class, plus ``accuracy``, ``macro avg`` and ``weighted avg``. Undefined metrics are 0.
    """
    class_counts_expr = """stack(2, actual, IF(actual = predicted, n, 0), 0L, IF(actual = predicted, 0, n),
                        predicted, 0L, IF(actual = predicted, 0, n), 0L) AS (class, tp, fp, fn)"""
    per_class = (
        confusion_df.selectExpr(class_counts_expr)
        .groupBy(map_labels("class", class_names).alias("name"))
        .agg(*to_columns("sum(tp) AS tp", "sum(fp) AS fp", "sum(fn) AS fn"))
        .selectExpr("name", "tp + fn AS support", *_class_metric_exprs())
    )
    # Every report row is a weighted mean over classes. Accuracy is recall weighted by support.
    report_rows_expr = """stack(4, name, 1L, precision, recall, f1,
                        'accuracy', support, recall, recall, recall,
                        'macro avg', 1L, precision, recall, f1,
                        'weighted avg', support, precision, recall, f1) AS (class_name, weight, p, r, f)"""
    weighted_means = (
        f"{_safe_divide(f'sum(weight * {metric_col})', 'sum(weight)')} AS {name}"
        for name, metric_col in (("precision", "p"), ("recall", "r"), ("f1", "f"))
    )
    return (
        per_class.selectExpr("support", report_rows_expr)
        .groupBy("class_name")
        .agg(*to_columns(*weighted_means, "sum(support) AS support"))
    )


def add_residuals(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Add ``residual``, the label minus the prediction, so that an underestimate is positive."""
    return df.withColumn(
        "residual",
        expr(f"double({value_or_null(df, label)}) - {value_or_null(df, predicted)}"),
    )


def regression_metrics(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(by..., n, rmse, mae, r2)`` over complete rows. ``r2`` is NULL if all labels are equal."""
    y = quote_identifier(label)
    residuals_df = add_residuals(
        complete_cases(df, [*by, label, predicted]), label, predicted
    )
    return residuals_df.groupBy(*quote_identifiers(by)).agg(
        *to_columns(
            "count(*) AS n",
            "sqrt(avg(residual * residual)) AS rmse",
            "avg(abs(residual)) AS mae",
            f"IF(min({y}) < max({y}), 1 - try_divide(avg(residual * residual), var_pop({y})), NULL) AS r2",
        )
    )


def add_prediction_and_loss(
    df: DataFrame, label: str, logits: str = "logits"
) -> DataFrame:
    """Add ``predicted``, the argmax of the logits (first index on ties), and the row's cross-entropy ``loss``."""
    return df.withColumns(
        {"predicted": argmax(logits), "loss": cross_entropy(logits, label)}
    )


def evaluate_logits(
    df: DataFrame, label: str, logits: str = "logits", by: Sequence[str] = ()
) -> DataFrame:
    """Return cross-entropy and top-1 accuracy, averaged over rows, as ``(by..., n, loss, accuracy)``."""
    metric_exprs = to_columns(
        "count(*) AS n",
        "avg(loss) AS loss",
        f"avg(double(predicted = {quote_identifier(label)})) AS accuracy",
    )
    return (
        add_prediction_and_loss(df, label, logits)
        .groupBy(*quote_identifiers(by))
        .agg(*metric_exprs)
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metric_exprs() -> list[str]:
    return [
        f"{_safe_divide('tp', 'tp + fp')} AS precision",
        f"{_safe_divide('tp', 'tp + fn')} AS recall",
        f"{_safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
    ]


def _counts_by_threshold(
    df: DataFrame, label: str, score: str, by: Sequence[str], pos_label: Scalar
) -> DataFrame:
    """Count positive and negative rows for each distinct score, returning ``(by..., threshold, pos, neg)``."""
    is_positive = f"{quote_identifier(label)} = {literal(pos_label)}"
    return (
        complete_cases(df, [*by, label, score])
        .groupBy(
            *quote_identifiers(by),
            expr(f"double({quote_identifier(score)}) AS threshold"),
        )
        .agg(
            *to_columns(
                f"count_if({is_positive}) AS pos",
                f"count_if(NOT ({is_positive})) AS neg",
            )
        )
    )
