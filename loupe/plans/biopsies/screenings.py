"""Evaluation of external labs' initial screenings against the final diagnosis. Resent screenings are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.joins import attach_columns, select_by_keys
from loupe.operators.metrics import binary_metrics, roc_auc, roc_curve
from loupe.plans.biopsies.cases import KEY, LABEL, load_biopsies, load_diagnoses
from loupe.runtime import run_concurrently, materialize, resolve_output_folder
from loupe.sources.sinks import write_table
from loupe.sources.tables import load_table


def screening_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 from each lab's verdicts, and exact ROC AUC from its scores."""
    screenings_df = materialize(
        _load_labeled_screenings(
            spark, data_dir, "IF(verdict IN (0, 1), verdict, NULL) AS verdict"
        )
    )
    auc_df = roc_auc(screenings_df, LABEL, "benign_score", ["lab"])
    return binary_metrics(screenings_df, LABEL, "verdict", ["lab"]).join(
        auc_df, "lab", "left"
    )


def screening_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab's exact ROC curve, dropping redundant points."""
    return roc_curve(
        _load_labeled_screenings(spark, data_dir), LABEL, "benign_score", ["lab"]
    )


def biopsy_review_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the biopsies that any external lab flagged as malignant, writing them and the rest to separate tables."""
    folder = resolve_output_folder(spark, "biopsy_review_cohort", output_dir)
    biopsies_df = load_biopsies(spark, data_dir)
    flagged_keys_df = (
        load_table(spark, data_dir, "screenings").filter("verdict = 0").select(KEY)
    )
    cohort_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            select_by_keys(biopsies_df, flagged_keys_df), f"{folder}/picked"
        ),
        lambda: write_table(
            select_by_keys(biopsies_df, flagged_keys_df, members=False),
            f"{folder}/rest",
        ),
    )
    return cohort_df


def _load_labeled_screenings(
    spark: SparkSession, data_dir: str, *extra_exprs: str
) -> DataFrame:
    screenings_df = load_table(spark, data_dir, "screenings").filter("lab IS NOT NULL")
    deduplicated_df = screenings_df.selectExpr(
        "screening_id", KEY, "lab", "benign_score", *extra_exprs
    ).distinct()
    labeled_df = attach_columns(
        deduplicated_df,
        load_diagnoses(spark, data_dir),
        [KEY],
        "inner",
        among=screenings_df,
    )
    return labeled_df.drop("screening_id", KEY)
