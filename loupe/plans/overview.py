"""Shape and missing-value summary of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loupe.operators.quality import table_shape
from loupe.runtime import materialize, resolve_output_folder
from loupe.sources.sinks import collect_records, write_summary_json
from loupe.sources.tables import load_table

__all__ = ["dataset_shape_summary"]

TABLES = ("biopsies", "diamonds", "penguins", "shoppers", "vehicles")


def dataset_shape_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the shape and missing-value count of each raw input table, and write the summary as JSON."""
    shapes = {name: table_shape(load_table(spark, data_dir, name)) for name in TABLES}
    named_shapes = (
        shape.select(lit(name).alias("table_name"), "*")
        for name, shape in shapes.items()
    )
    summary = materialize(reduce(DataFrame.union, named_shapes))
    summary_by_table = {
        record.pop("table_name"): record for record in collect_records(summary)
    }
    write_summary_json(
        spark,
        summary_by_table,
        f"{resolve_output_folder(spark, 'dataset_shape_summary', output_dir)}/summary",
    )
    return summary
