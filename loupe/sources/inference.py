"""Schema inference for folders of CSV files with no declared column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode, when

from loupe.functions.numeric import parse_decimal
from loupe.functions.sql import to_columns
from loupe.functions.text import map_labels
from loupe.operators.cleaning import nullify_sentinels
from loupe.runtime import collect_bounded, run_concurrently, materialize
from loupe.sources.sinks import write_table
from loupe.sources.text import read_numbered_lines, split_csv_lines

# Inferred column kinds and their Spark types, in widening order: each can represent all values of the earlier ones.
KINDS = {"empty": "string", "integer": "bigint", "float": "double", "text": "string"}
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def infer_csv_folder(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    output_dir: str,
    na_values: Sequence[str] = ("", "NA"),
) -> DataFrame:
    """Name CSV columns by position, infer their types, and report which files cause type widening.

    Each file's first line is skipped as its header. Writes the typed table to ``records`` and malformed lines to
    ``quarantine``, both under ``output_dir``. Returns one row per file and column with the ``records`` and
    ``missing`` counts, the narrowest ``kind`` that fits the file, and the ``folder_kind`` that fits all files.
    """
    fields = [f"field_{position}" for position in range(len(column_names))]
    lines = nullify_sentinels(
        split_csv_lines(read_numbered_lines(spark, path), "line_text", fields),
        na_values,
        fields,
    )
    lines = lines.withColumn("is_record", expr("line_no > 1 AND well_formed"))
    type_ranks = posexplode(
        array(*(when(col("is_record"), _width(field)) for field in fields))
    )
    aggregates = to_columns(
        "count(width) AS records",
        "count_if(width = 0) AS missing",
        "coalesce(max(width), 0) AS width",
    )
    profile = (
        lines.select("file_name", type_ranks.alias("position", "width"))
        .groupBy("file_name", "position")
        .agg(*aggregates)
    )
    profile = materialize(profile)
    kind_by_rank = dict(enumerate(KINDS))
    max_ranks = dict(
        collect_bounded(
            profile.groupBy("position").max("width"), len(column_names), "columns"
        )
    )
    folder_kinds = {
        position: kind_by_rank[max_ranks.get(position, 0)]
        for position in range(len(column_names))
    }

    typed_columns = (
        col(field).cast(KINDS[kind])
        for field, kind in zip(fields, folder_kinds.values())
    )
    malformed_lines = lines.filter("line_no > 1 AND NOT well_formed").select(
        "file_name", "line_no", "line_text"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            lines.filter("is_record").select(*typed_columns).toDF(*column_names),
            f"{output_dir}/records",
        ),
        lambda: write_table(malformed_lines, f"{output_dir}/quarantine"),
    )
    return profile.select(
        "file_name",
        map_labels("position", dict(enumerate(column_names))).alias("column_name"),
        "records",
        "missing",
        map_labels("width", kind_by_rank).alias("kind"),
        map_labels("position", folder_kinds).alias("folder_kind"),
    )


def _width(field: str) -> Column:
    """Return the index in :data:`KINDS` of the narrowest kind that can represent the field's value."""
    value = col(field)
    is_decimal = parse_decimal(value).isNotNull()
    return (
        when(value.isNull(), 0)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(is_decimal, 2)
        .otherwise(3)
    )
