"""Classifiers that predict a biopsy's diagnosis from its measurements. Class 1 (benign) is the positive class."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loupe.ml import (
    ForestClassifier,
    KernelSvm,
    Logistic,
    TrainingSet,
    best_score,
    cross_validate,
    fit_model,
    grid_search,
    rank_features,
    save_and_verify,
    save_model,
    select_and_refit,
    selected_features,
)
from loupe.ml.training import Learner
from loupe.operators import rules
from loupe.operators.cleaning import nullify_non_finite
from loupe.operators.metrics import (
    binary_metrics,
    classification_report,
    confusion_matrix,
    roc_auc,
    roc_curve,
)
from loupe.operators.quality import table_shape
from loupe.operators.sampling import stratified_kfold, stratified_split
from loupe.operators.statistics import describe_numeric, value_counts
from loupe.plans.biopsies.cases import (
    DIAGNOSES,
    FEATURES,
    NUM_FOLDS,
    NUM_SELECTED_FEATURES,
    KEY,
    LABEL,
    MEASUREMENTS,
    VALID_DIAGNOSIS_RULE,
    load_biopsies,
    load_cases,
    add_diagnosis_label,
    add_ratio_features,
)
from loupe.runtime import (
    run_concurrently,
    create_local_table,
    materialize,
    resolve_output_folder,
)
from loupe.sources.sinks import (
    collect_single_record,
    collect_records,
    write_csv,
    write_reports,
    write_summary_json,
    write_table,
)

CANDIDATE_MODELS = {
    "logistic": Logistic(keep=NUM_SELECTED_FEATURES, c=1.0),
    "forest": ForestClassifier(keep=NUM_SELECTED_FEATURES, trees=100),
    "svm": KernelSvm(keep=NUM_SELECTED_FEATURES, c=1.0),
}
FEATURE_COUNTS = (10, 15, 20)
PARAM_GRIDS = {
    "logistic": {"keep": FEATURE_COUNTS, "c": (0.01, 0.1, 1.0, 10.0)},
    "forest": {
        "keep": FEATURE_COUNTS,
        "trees": (100, 200, 400),
        "depth": (None, 5, 10),
    },
    "svm": {"keep": FEATURE_COUNTS, "c": (0.1, 1.0, 10.0)},
}


def biopsy_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare three classifiers on the training set, tune the best one, and evaluate it on the test set.

    Returns each case's split and prediction. Also writes the labelled table, its statistics, the rejected
    rows, the evaluation reports, the best model's top features (if available) and a summary.
    """
    folder = resolve_output_folder(spark, "biopsy_diagnosis", output_dir)
    cases_df = _load_split_cases(spark, data_dir)
    with _build_cv_training_set(cases_df.filter("split = 'train'")) as training_set:
        selection, input_summary = run_concurrently(
            spark,
            lambda: select_and_refit(training_set, CANDIDATE_MODELS, PARAM_GRIDS),
            lambda: _write_input_reports(load_biopsies(spark, data_dir), folder),
        )
    scored_df = _predict_diagnosis(selection.model, cases_df).withColumn(
        "model", lit(selection.winner)
    )
    scored_df = scored_df.select(KEY, LABEL, "split", "model", "predicted", "p_benign")
    predictions_df = write_table(scored_df, f"{folder}/predictions")
    write_csv(
        rank_features(spark, selection.model, NUM_SELECTED_FEATURES),
        f"{folder}/top_features",
    )
    model_summary = {
        "test_metrics": _write_evaluation_reports(
            predictions_df.filter("split = 'test'"), folder
        ),
        "selected_features": selected_features(selection.model),
    }
    write_summary_json(
        spark, input_summary | selection.summary() | model_summary, f"{folder}/summary"
    )
    return predictions_df


def biopsy_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three classifiers on the same stratified folds and flag the best one."""
    with _build_cv_training_set(load_cases(spark, data_dir)) as training_set:
        scores = cross_validate(training_set, CANDIDATE_MODELS.values())
    rows = [
        (
            name,
            fold,
            metrics.tp,
            metrics.fp,
            metrics.fn,
            metrics.tn,
            metrics.f1,
            score.mean,
            score.std,
            score is best_score(scores),
        )
        for name, score in zip(CANDIDATE_MODELS, scores)
        for fold, metrics in score.folds.items()
    ]
    schema = """model string, fold int, tp bigint, fp bigint, fn bigint, tn bigint,
                f1 double, mean_f1 double, std_f1 double, is_best boolean"""
    return create_local_table(spark, rows, schema)


def biopsy_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search the logistic regression's feature count and regularisation, then refit and save the best model."""
    with _build_cv_training_set(load_cases(spark, data_dir)) as training_set:
        scores = grid_search(
            training_set, CANDIDATE_MODELS["logistic"], PARAM_GRIDS["logistic"]
        )
        best = best_score(scores)
        (model,) = training_set.fit(best.learner)
    save_model(
        spark,
        model,
        f"{resolve_output_folder(spark, 'biopsy_grid_search', output_dir)}/model",
    )
    rows = [
        (
            setting_id,
            score.learner.keep,
            score.learner.c,
            score.values,
            score.mean,
            score.std,
            score is best,
        )
        for setting_id, score in enumerate(scores, start=1)
    ]
    schema = "setting int, k int, c double, fold_f1 array<double>, mean_f1 double, std_f1 double, is_best boolean"
    return create_local_table(spark, rows, schema)


def biopsy_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression on all cases, save it, and rank its standardised coefficients."""
    cases_df = load_cases(spark, data_dir)
    model = fit_model(cases_df, KEY, FEATURES, LABEL, CANDIDATE_MODELS["logistic"])
    model = save_and_verify(
        model,
        f"{resolve_output_folder(spark, 'biopsy_logistic_model', output_dir)}/model",
        cases_df,
    )
    schema = "term string, coefficient double, weight_rank int"
    intercept_df = create_local_table(
        spark, [("intercept", model.stages[-1].intercept, None)], schema
    )
    return intercept_df.union(rank_features(spark, model))


def biopsy_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf_share: float = 0.0,
) -> DataFrame:
    """Fit a random forest on the training set, score all cases, and write the feature ranking.

    Unpruned trees grow with the input size and are stored in the shared folder. Set ``min_leaf_share`` to limit their size.
    """
    model, predictions_df = _fit_and_predict(
        spark,
        data_dir,
        replace(CANDIDATE_MODELS["forest"], min_leaf_share=min_leaf_share),
    )
    write_csv(
        rank_features(spark, model),
        f"{resolve_output_folder(spark, 'biopsy_forest_model', output_dir)}/feature_ranking",
    )
    return predictions_df.select(KEY, LABEL, "split", "p_benign", "predicted")


def biopsy_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM on the training set and return predictions and probabilities for all cases."""
    _, predictions_df = _fit_and_predict(spark, data_dir, CANDIDATE_MODELS["svm"])
    return predictions_df.select(KEY, LABEL, "split", "margin", "predicted", "p_benign")


def _load_split_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(load_cases(spark, data_dir), KEY, LABEL)


def _build_cv_training_set(cases_df: DataFrame) -> TrainingSet:
    return TrainingSet(
        stratified_kfold(cases_df, KEY, LABEL, NUM_FOLDS),
        KEY,
        FEATURES,
        LABEL,
        classes=True,
        fold="fold",
    )


def _predict_diagnosis(model: PipelineModel, cases_df: DataFrame) -> DataFrame:
    scored_df = model.transform(
        cases_df.select(KEY, LABEL, "split", *selected_features(model))
    )
    return scored_df.withColumnsRenamed(
        {"prediction": "predicted", "probability": "p_benign"}
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[PipelineModel, DataFrame]:
    cases_df = _load_split_cases(spark, data_dir)
    model = fit_model(cases_df.filter("split = 'train'"), KEY, FEATURES, LABEL, learner)
    return model, _predict_diagnosis(model, cases_df)


def _write_input_reports(biopsies_df: DataFrame, folder: str) -> dict:
    """Write the labelled table, its statistics and the rejected rows. Return the shape and class and rejection counts."""
    labelled_df = add_diagnosis_label(biopsies_df)
    rejection_reason = rules.first_violation(
        [VALID_DIAGNOSIS_RULE, rules.not_null("missing_feature", FEATURES)]
    )
    rejected_df = (
        add_ratio_features(nullify_non_finite(biopsies_df))
        .withColumn("reason", rejection_reason)
        .filter("reason IS NOT NULL")
    )
    shape, class_counts, rejection_counts, _ = run_concurrently(
        biopsies_df.sparkSession,
        lambda: collect_single_record(table_shape(biopsies_df)),
        lambda: collect_records(
            value_counts(
                write_table(labelled_df, f"{folder}/labelled"), "diagnosis_label"
            )
        ),
        lambda: collect_records(
            write_table(rejected_df, f"{folder}/set_aside").groupBy("reason").count()
        ),
        lambda: write_csv(
            describe_numeric(biopsies_df, MEASUREMENTS), f"{folder}/summary_statistics"
        ),
    )
    return {"shape": shape, "class_counts": class_counts, "set_aside": rejection_counts}


def _write_evaluation_reports(test_df: DataFrame, folder: str) -> dict:
    """Write the confusion matrix, classification report and ROC curve. Return the binary metrics and ROC AUC."""
    confusion_df = materialize(
        confusion_matrix(test_df, LABEL, "predicted", list(DIAGNOSES))
    )
    metrics, auc, _ = run_concurrently(
        test_df.sparkSession,
        lambda: collect_single_record(binary_metrics(test_df, LABEL, "predicted")),
        lambda: collect_single_record(roc_auc(test_df, LABEL, "p_benign")),
        lambda: write_reports(
            test_df.sparkSession,
            folder,
            confusion_matrix=lambda: confusion_df,
            classification_report=lambda: classification_report(
                confusion_df, DIAGNOSES
            ),
            roc_curve=lambda: roc_curve(test_df, LABEL, "p_benign"),
        ),
    )
    return metrics | auc
