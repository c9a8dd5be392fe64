"""Feature preparation for vehicle records. All statistics are fitted on training rows only, to avoid leakage."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loupe.functions.sql import quote_identifier, quote_identifiers
from loupe.functions.text import canonicalize_aliases, normalize_text
from loupe.ml import (
    fit_preprocessor,
    load_model,
    prepared_columns,
    save_and_verify,
    save_model,
)
from loupe.ml.features import NUMERIC, MedianImputer
from loupe.operators.cleaning import (
    add_missing_indicator,
    change_log,
    nullify_non_finite,
)
from loupe.operators.derive import round_columns
from loupe.operators.ordering import add_row_id
from loupe.operators.outliers import (
    any_outlier_condition,
    flag_outliers,
    compute_iqr_fences,
    outlier_summary,
)
from loupe.operators.quality import (
    check_prepared,
    enforce_checks,
    missing_by_group,
    table_shape,
)
from loupe.operators.reshape import melt
from loupe.operators.sampling import train_test_split
from loupe.operators.statistics import describe_numeric
from loupe.plans.vehicles import ingest
from loupe.runtime import run_concurrently, materialize, resolve_output_folder
from loupe.sources.sinks import (
    collect_single_record,
    export_features,
    write_csv,
    write_reports,
    write_summary_json,
    write_table,
)
from loupe.sources.tables import load_code_lists, load_table

CONTINUOUS_COLUMNS = ("displacement", "horsepower", "weight", "acceleration")
SCALED_COLUMNS = (*CONTINUOUS_COLUMNS, "model_year")
CATEGORICAL_COLUMNS = ("cylinders", "origin")
_OUTLIER_FLAG_COLUMNS = tuple(f"{name}_outlier" for name in CONTINUOUS_COLUMNS)
IS_BASE = "cohort = 'base'"
IS_TRAIN = "split = 'train'"


def vehicle_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse, audit, split, impute, scale and encode raw vehicle text, and save the fitted preprocessor.

    Outliers are flagged but not dropped. Rejected lines are quarantined, or fail the job if ``strict``.
    """
    folder = resolve_output_folder(spark, "vehicle_prepare", output_dir)
    validated_df = ingest.add_status(ingest.parse_lines(spark, data_dir), strict)
    accepted_df = ingest.select_accepted_records(validated_df).withColumns(
        {name: col(name).cast("int") for name in CATEGORICAL_COLUMNS}
    )
    row_ids_df, split_df = run_concurrently(
        spark,
        lambda: add_row_id(accepted_df.select("line_id"), ["line_id"]),
        lambda: train_test_split(_correct_names(accepted_df, data_dir), "line_id"),
    )
    records = write_table(
        add_missing_indicator(split_df.join(row_ids_df, "line_id"), ["horsepower"]),
        f"{folder}/records",
    )

    train_df = records.filter(IS_TRAIN)
    preprocessor, fences = run_concurrently(
        spark,
        lambda: save_and_verify(
            _fit_preprocessor(train_df), f"{folder}/preprocessor", records
        ),
        lambda: compute_iqr_fences(train_df, CONTINUOUS_COLUMNS),
    )
    prepared_df = preprocessor.transform(
        flag_outliers(records, fences, CONTINUOUS_COLUMNS)
    )
    feature_cols = prepared_columns(prepared_df)
    checks = check_prepared(
        accepted_df,
        prepared_df,
        "line_id",
        feature_cols,
        prepared_columns(prepared_df, NUMERIC),
        IS_TRAIN,
    )
    checks = enforce_checks(materialize(checks))

    medians = _get_imputer_medians(preprocessor, ["horsepower"])
    cleaned_df = MedianImputer(medians).transform(records)
    outlier_counts = outlier_summary(prepared_df, fences, CONTINUOUS_COLUMNS, IS_TRAIN)
    corrections = change_log(records, "row_id", "car_name_raw", "car_name")

    def write_audit() -> None:
        audit = {
            "raw_text": ingest.counts_to_nested_dict(
                ingest.compute_audit_counts(validated_df)
            ),
            "names_changed": corrections.count(),
            "splits": missing_by_group(records, ["horsepower"], ["split"]),
            "training_medians": medians,
            "after_cleaning": collect_single_record(
                table_shape(cleaned_df.select(*ingest.FIELDS))
            ),
            "outliers": outlier_counts,
            "features": feature_cols,
            "checks": checks,
        }
        write_summary_json(spark, audit, f"{folder}/audit_summary")

    run_concurrently(
        spark,
        write_audit,
        lambda: ingest.write_quarantine(validated_df, folder),
        lambda: write_table(cleaned_df, f"{folder}/cleaned"),
        lambda: write_table(
            prepared_df.select("row_id", *_OUTLIER_FLAG_COLUMNS),
            f"{folder}/outlier_flags",
        ),
        lambda: export_features(
            prepared_df, "row_id", feature_cols, "mpg", "split", folder
        ),
        lambda: write_reports(
            spark,
            folder,
            name_corrections=lambda: corrections,
            initial_statistics=lambda: round_columns(
                describe_numeric(records, ingest.NUMERIC_FIELDS), 4
            ),
            outlier_summary=lambda: outlier_counts,
        ),
    )
    return prepared_df.selectExpr(
        "line_id",
        "row_id",
        "split",
        "mpg",
        "car_name",
        "horsepower_missing",
        f"{any_outlier_condition(CONTINUOUS_COLUMNS)} AS is_outlier",
        f"CAST(array({', '.join(quote_identifiers(feature_cols))}) AS array<double>) AS features",
    )


def vehicle_name_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise car names, correct misspelt makes, and write a change log of raw and corrected names."""
    corrected_df = _correct_names(load_table(spark, data_dir, "vehicles"), data_dir)
    corrections = materialize(
        change_log(corrected_df, "vehicle_id", "car_name_raw", "car_name")
    )
    write_csv(
        corrections,
        f"{resolve_output_folder(spark, 'vehicle_name_corrections', output_dir)}/name_corrections",
    )
    return corrections


def vehicle_outlier_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit IQR fences on the base cohort, write outlier flags for every vehicle, and return the flag counts."""
    vehicles = load_table(spark, data_dir, "vehicles")
    fences = compute_iqr_fences(vehicles.filter(IS_BASE), CONTINUOUS_COLUMNS)
    flags_df = flag_outliers(vehicles, fences, CONTINUOUS_COLUMNS).select(
        "vehicle_id", "cohort", *_OUTLIER_FLAG_COLUMNS
    )
    flags_df = write_table(
        flags_df,
        f"{resolve_output_folder(spark, 'vehicle_outlier_summary', output_dir)}/outlier_flags",
    )
    summary_df = outlier_summary(flags_df, fences, CONTINUOUS_COLUMNS, IS_BASE)
    return summary_df.withColumnsRenamed(
        {"train_flagged": "base_flagged", "test_flagged": "new_flagged"}
    )


def vehicle_saved_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the base cohort, save it, and apply the reloaded model to all vehicles.

    Writes wide feature and target tables per cohort, and returns one row per vehicle and feature.
    """
    folder = resolve_output_folder(spark, "vehicle_saved_preprocessor", output_dir)
    vehicles = add_missing_indicator(
        nullify_non_finite(load_table(spark, data_dir, "vehicles")), ["horsepower"]
    )
    save_model(
        spark, _fit_preprocessor(vehicles.filter(IS_BASE)), f"{folder}/preprocessor"
    )
    prepared_df = load_model(spark, f"{folder}/preprocessor").transform(vehicles)
    feature_cols = prepared_columns(prepared_df)
    enforce_checks(
        check_prepared(
            vehicles,
            prepared_df,
            "vehicle_id",
            feature_cols,
            prepared_columns(prepared_df, NUMERIC),
            IS_BASE,
        )
    )
    export_features(prepared_df, "vehicle_id", feature_cols, "mpg", "cohort", folder)
    return melt(
        prepared_df,
        {name: f"double({quote_identifier(name)})" for name in feature_cols},
        ["vehicle_id"],
        value="feature_value",
    )


def _correct_names(vehicles: DataFrame, data_dir: str) -> DataFrame:
    """Normalise ``car_name`` and resolve make aliases, keeping the original as ``car_name_raw``."""
    aliases = load_code_lists(vehicles.sparkSession, data_dir).aliases("make_alias")
    normalized_df = vehicles.withColumns(
        {"car_name_raw": col("car_name"), "car_name": normalize_text("car_name")}
    )
    return normalized_df.withColumn(
        "car_name", canonicalize_aliases("car_name", aliases)
    )


def _fit_preprocessor(train_df: DataFrame) -> PipelineModel:
    return fit_preprocessor(
        train_df, SCALED_COLUMNS, CATEGORICAL_COLUMNS, ["horsepower_missing"]
    )


def _get_imputer_medians(
    preprocessor: PipelineModel, cols: list[str]
) -> dict[str, float]:
    (imputer,) = (
        stage for stage in preprocessor.stages if isinstance(stage, MedianImputer)
    )
    return {
        name: imputer.medians[NUMERIC + name]
        for name in cols
        if NUMERIC + name in imputer.medians
    }
