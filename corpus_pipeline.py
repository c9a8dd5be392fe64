"""Build a training mix from raw documents: filter, deduplicate, decontaminate and interleave.

Each stage consumes the previous stage's output, which is materialized as Parquet and read back. Every stage except the
last preserves the input columns, regardless of their names. NULL text is treated as empty, duplicate rows are handled
identically until near-duplicate removal, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, struct

from loupe.llm.decontamination import find_contamination
from loupe.llm.jobs import select_trusted_documents
from loupe.llm.line_dedup import dedup_lines
from loupe.llm.mixing import mix_sources
from loupe.llm.quality_rules import apply_quality_rules
from loupe.llm.simhash import drop_near_duplicates
from loupe.llm.texts import has_word
from loupe.scratch import stored
from loupe.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. NULL and empty texts always fail."""
    trusted_df = select_trusted_documents(docs, load_table(spark, sf_dir, "labels"))
    return _unpack_extra_columns(
        apply_quality_rules(_pack_extra_columns(docs), trusted_df).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, update ``n_chars``, and drop documents with no remaining words."""
    # explode() blocks predicate pushdown, so each text is rebuilt only once.
    deduped_df = dedup_lines(_pack_extra_columns(docs)).select(
        "rest", explode(array("kept_text")).alias("text")
    )
    return _unpack_extra_columns(
        deduped_df.filter(has_word(col("text"))), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. NULL IDs sort first."""
    return _unpack_extra_columns(
        drop_near_duplicates(_pack_extra_columns(docs), shingle=3, radius=2)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. NULL and empty texts never match."""
    return _unpack_extra_columns(
        find_contamination(
            _pack_extra_columns(docs), load_table(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents for the temperature-scaled mix and add the read order as ``mix_slot`` and ``mix_offset``.

    NULL is treated as a separate source. Existing columns with either name are overwritten.
    """
    return _unpack_extra_columns(
        mix_sources(_pack_extra_columns(docs)).filter("selected"),
        mix_slot=col("slot"),
        mix_offset=col("offset"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the original row into a struct so output columns cannot overwrite it."""
    return docs.select(
        "doc_id", "text", "source", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_extra_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    row = col("rest").withField("text", col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
