"""Missing values that remain in the vehicle table after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from loupe.errors import DataQualityError
from loupe.functions.sql import any_of, literal
from loupe.ml import fit_imputer
from loupe.operators.cleaning import add_missing_indicator, nullify_non_finite
from loupe.operators.reshape import aggregate_to_long
from loupe.plans.vehicles.ingest import FIELDS
from loupe.plans.vehicles.preparation import IS_BASE
from loupe.runtime import materialize, resolve_output_folder
from loupe.sources.sinks import collect_records, write_summary_json, write_table
from loupe.sources.tables import load_table


def vehicle_remaining_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count missing values per field before and after imputing horsepower with the base cohort's median.

    Writes the cleaned table and a JSON summary to the output folder. If ``strict``, then raises
    ``DataQualityError`` when any missing values remain.
    """
    folder = resolve_output_folder(spark, "vehicle_remaining_gaps", output_dir)
    vehicles = add_missing_indicator(
        nullify_non_finite(load_table(spark, data_dir, "vehicles")), ["horsepower"]
    )
    imputer = fit_imputer(vehicles.filter(IS_BASE), ["horsepower"])
    cleaned_df = write_table(imputer.transform(vehicles), f"{folder}/cleaned")

    def build_counts_expr(fields: list[str], fill_value: float | None) -> str:
        missing_after = [f"{name} IS NULL" for name in fields]
        missing_before = [
            "horsepower_missing = 1" if name == "horsepower" else f"{name} IS NULL"
            for name in fields
        ]
        totals = (
            " + ".join(f"count_if({condition})" for condition in conditions)
            for conditions in (missing_before, missing_after)
        )
        return f"struct({', '.join(totals)}, count_if({any_of(missing_after)}), double({literal(fill_value)}))"

    agg_exprs = {
        name: build_counts_expr([name], imputer.medians.get(name)) for name in FIELDS
    } | {"all": build_counts_expr(FIELDS, None)}
    counts_df = aggregate_to_long(cleaned_df, agg_exprs).select("feature", "_value.*")
    counts_df = materialize(
        counts_df.toDF(
            "field", "missing_before", "missing_after", "incomplete_rows", "fill_value"
        )
    )
    counts_by_field = {
        record.pop("field"): record for record in collect_records(counts_df)
    }
    write_summary_json(spark, counts_by_field, f"{folder}/summary")
    if strict and counts_by_field["all"]["missing_after"]:
        raise DataQualityError(
            f"{counts_by_field['all']['missing_after']:,} cells are still missing after cleaning."
        )
    return counts_df
