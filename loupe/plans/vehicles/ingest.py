"""Parsing and auditing of raw vehicle text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

from loupe.functions.sql import any_of, to_columns
from loupe.operators import rules
from loupe.operators.cleaning import coerce_numeric, mark_duplicates, nullify_sentinels
from loupe.operators.quality import count_rule_violations, enforce_checks
from loupe.operators.reshape import aggregate_to_long
from loupe.operators.rules import Rule
from loupe.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    ensure_min_partitions,
)
from loupe.sources.sinks import (
    collect_records,
    write_csv,
    write_summary_json,
    write_table,
)
from loupe.sources.tables import load_table
from loupe.sources.text import split_whitespace_lines

NUMERIC_FIELDS = (
    "mpg",
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
    "origin",
)
FIELDS = (*NUMERIC_FIELDS, "car_name")
MEASUREMENTS = ("mpg", "displacement", "horsepower", "weight", "acceleration")
MISSING_MARKER = "?"
# Valid domain of each numeric field. Measurements must be positive or null; codes must be one of the listed values.
DOMAIN_RULES = (
    *(rules.positive(name, [name], nullable=True) for name in MEASUREMENTS),
    rules.one_of("cylinders", (3, 4, 5, 6, 8)),
    rules.one_of("origin", (1, 2, 3)),
    rules.one_of("model_year", range(70, 83)),
)
# A line's status is the name of the first rule it violates, or "ok" if it passes them all.
REJECTION_RULES = (
    Rule("bad_shape", "NOT well_formed"),
    Rule("bad_number", any_of(f"{name}_invalid" for name in NUMERIC_FIELDS)),
    rules.combine_rules(
        "bad_domain", [rules.not_null("required", ["mpg", "car_name"]), *DOMAIN_RULES]
    ),
    Rule("duplicate", "is_duplicate"),
)


def vehicle_text_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse vehicle lines into typed records, quarantining malformed, invalid and duplicate lines.

    Returns every line with its status. Writes the raw tokens, accepted records and quarantined lines to the
    output folder. If ``strict``, any rejected line fails the job before any output is written.
    """
    folder = resolve_output_folder(spark, "vehicle_text_ingest", output_dir)
    validated_df = add_status(parse_lines(spark, data_dir), strict)
    run_concurrently(
        spark,
        lambda: write_csv(
            validated_df.filter("well_formed").select("line_id", "tokens.*"),
            f"{folder}/raw_tokens",
        ),
        lambda: write_table(
            select_accepted_records(validated_df), f"{folder}/vehicles"
        ),
        lambda: write_quarantine(validated_df, folder),
    )
    return validated_df.select("line_id", "status", *FIELDS)


def vehicle_audit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid tokens, missing values, domain violations and duplicates in the raw text, and save as JSON."""
    counts_df = materialize(compute_audit_counts(parse_lines(spark, data_dir)))
    write_summary_json(
        spark,
        counts_to_nested_dict(counts_df),
        f"{resolve_output_folder(spark, 'vehicle_audit_summary', output_dir)}/audit",
    )
    return counts_df


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vehicle line into ``well_formed``, raw ``tokens``, typed fields and their invalid flags."""
    lines_df = (
        load_table(spark, data_dir, "source_lines")
        .filter("dataset = 'vehicles'")
        .select("line_id", "line_text")
    )
    tokenized_df = split_whitespace_lines(
        ensure_min_partitions(lines_df), "line_text", FIELDS
    ).withColumn("tokens", struct(*FIELDS))
    return coerce_numeric(
        nullify_sentinels(tokenized_df, [MISSING_MARKER], FIELDS), NUMERIC_FIELDS
    )


def add_status(parsed_df: DataFrame, strict: bool) -> DataFrame:
    """Add a validation ``status`` column to the parsed lines.

    The lines are materialized first, so the text is parsed only once and later reads can prune columns.
    """
    parsed_df = write_table(
        parsed_df, resolve_output_folder(parsed_df.sparkSession, "parsed-vehicles")
    )
    flagged_df = mark_duplicates(parsed_df, "line_id", FIELDS)
    validated_df = flagged_df.withColumn(
        "status", coalesce(rules.first_violation(REJECTION_RULES), lit("ok"))
    )
    if strict:
        enforce_checks(
            count_rule_violations(
                validated_df,
                [
                    Rule(rule.name, f"status = '{rule.name}'")
                    for rule in REJECTION_RULES
                ],
            )
        )
    return validated_df


def select_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.filter("status = 'ok'").select("line_id", *FIELDS)


def write_quarantine(validated_df: DataFrame, folder: str) -> None:
    """Write the raw text and status of rejected lines to the quarantine table."""
    write_table(
        validated_df.filter("status != 'ok'").select("line_id", "status", "line_text"),
        f"{folder}/quarantine",
    )


def compute_audit_counts(parsed_df: DataFrame) -> DataFrame:
    """Return audit counts as ``(field, measure, n)``. Identical records are grouped first, so one pass suffices."""
    invalid_count_exprs = (
        f"count_if({name}_invalid) AS {name}_invalid" for name in NUMERIC_FIELDS
    )
    grouped_df = parsed_df.groupBy("well_formed", *FIELDS).agg(
        *to_columns("count(*) AS copies", *invalid_count_exprs)
    )

    def build_count_expr(condition: str) -> str:
        return f"sum(IF(well_formed AND {condition}, copies, 0))"

    agg_exprs = {"all lines": "sum(copies)", "all records": build_count_expr("true")}
    agg_exprs["all duplicates"] = "sum(IF(well_formed, copies - 1, 0))"
    agg_exprs |= {f"{name} invalid": f"sum({name}_invalid)" for name in NUMERIC_FIELDS}
    agg_exprs |= {
        f"{name} missing": build_count_expr(f"{name} IS NULL") for name in FIELDS
    }
    agg_exprs |= {
        f"{rule.name} out_of_domain": build_count_expr(rule.broken)
        for rule in DOMAIN_RULES
    }
    return aggregate_to_long(grouped_df, agg_exprs).selectExpr(
        "split_part(feature, ' ', 1) AS field",
        "split_part(feature, ' ', 2) AS measure",
        "coalesce(_value, 0) AS n",
    )


def counts_to_nested_dict(counts_df: DataFrame) -> dict[str, dict[str, int]]:
    """Collect the output of :func:`compute_audit_counts` into a ``{field: {measure: n}}`` dict."""
    counts_by_field = {}
    for record in collect_records(counts_df):
        counts_by_field.setdefault(record["field"], {})[record["measure"]] = record["n"]
    return counts_by_field
