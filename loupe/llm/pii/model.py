"""Gradient-boosted trees for scoring candidate PII spans, with per-kind redaction thresholds."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, struct

from loupe.errors import ModelError
from loupe.functions.sql import literal, quote_identifier
from loupe.llm.pii.candidates import FEATURES, candidate_spans
from loupe.scratch import stored

# One of these folds is held out from training and used to calibrate the thresholds.
_CALIBRATION_FOLDS = 4
_SCORE_STEPS = 100
_PATTERNS_PER_TASK = 100_000


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble as a SQL expression for a ``span``'s probability, plus the redaction threshold for each kind.

    Kinds that never reached the target precision have no threshold.
    """

    formula: str
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated_df: DataFrame,
    text: str = "text",
    spans: str = "spans",
    precision: float = 0.98,
    num_trees: int = 12,
    max_depth: int = 5,
    seed: int = 42,
) -> SpanModel:
    """Train a span model on texts whose ``spans`` list all their PII as ``(kind, start, end)``. NULL means no PII.

    A candidate is labelled positive if it exactly matches an annotated span. Each kind's threshold is the lowest
    score of at least 0.5 at which the held-out candidates reach the target ``precision``. Raises :class:`ModelError`
    if there are no candidates to train on.
    """
    candidates_df = annotated_df.selectExpr(
        f"pmod(xxhash64({seed}, {quote_identifier(text)}), {_CALIBRATION_FOLDS}) = 0 AS held_out",
        f"{quote_identifier(spans)} AS truth",
        f"explode_outer({candidate_spans(text)}) AS span",
    )
    exact_match = " AND ".join(
        f"one.{field} = span.{field}" for field in ("kind", "start", "end")
    )
    label_expr = f"int(exists(truth, one -> {exact_match}) <=> true) AS label"
    labelled_df = candidates_df.filter("span IS NOT NULL").selectExpr(
        "held_out", label_expr, "span.*"
    )
    patterns_df = stored(
        labelled_df.groupBy("held_out", "kind", "label", *FEATURES).count(),
        "span-patterns",
    )
    formula = _fit_trees(patterns_df.filter("NOT held_out"), num_trees, max_depth, seed)
    scored_df = (
        patterns_df.filter("held_out")
        .withColumn("span", struct(*FEATURES))
        .withColumn("score", expr(formula))
    )
    return SpanModel(formula, _calibrate_thresholds(scored_df, precision))


def _fit_trees(
    patterns_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> str:
    """Fit boosted trees on the distinct feature patterns and return the model as a SQL expression.

    Patterns are weighted by their counts and sorted for a deterministic row order.
    """
    n_patterns = patterns_df.count()
    if not n_patterns:
        raise ModelError("The annotated texts hold no candidate spans to learn from.")
    sorted_df = patterns_df.repartition(
        1 + n_patterns // _PATTERNS_PER_TASK
    ).sortWithinPartitions(*FEATURES, "label")
    train_df = sorted_df.select(
        array_to_vector(array(*FEATURES)).alias("features"), "label", "count"
    )
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        weightCol="count",
        seed=seed,
    ).fit(train_df)
    margin = " + ".join(
        f"{literal(weight)} * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to nested SQL ``IF`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return literal(float(line.removeprefix("Predict:")))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(span.{list(FEATURES)[int(feature_index)]} <= {literal(float(threshold))}, {left_sql}, {right_sql})"


def _calibrate_thresholds(scored_df: DataFrame, precision: float) -> dict[str, float]:
    """Select each kind's threshold from a fixed grid, so only a small histogram is collected to the driver."""
    grouped = scored_df.filter("score >= 0.5").groupBy(
        "kind", floor(col("score") * _SCORE_STEPS).alias("step")
    )
    histogram = grouped.agg(
        expr("sum(count * label) AS right"), F.sum("count").alias("n")
    ).collect()
    thresholds = {}
    for kind in sorted({row.kind for row in histogram}):
        for step in range(_SCORE_STEPS // 2, _SCORE_STEPS + 1):
            selected = [
                row for row in histogram if row.kind == kind and row.step >= step
            ]
            if selected and sum(row.right for row in selected) >= precision * sum(
                row.n for row in selected
            ):
                thresholds[kind] = step / _SCORE_STEPS
                break
    return thresholds
