"""Corpus jobs. Each applies one operator, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    sha2,
    size,
    transform,
)

from loupe.llm.decontamination import find_contamination
from loupe.llm.licenses import scan_licenses
from loupe.llm.line_dedup import dedup_lines
from loupe.llm.mixing import schedule_documents
from loupe.llm.pii import KINDS, redact_personal_data, seed_model
from loupe.llm.quality_classifier import fit_quality_model
from loupe.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from loupe.llm.simhash import simhash_components
from loupe.llm.substring_dedup import dedup_substrings
from loupe.llm.warc import PAGE_ID_HEADER, read_warc, resolve_revisits, write_warc
from loupe.operators.joins import attach_columns, select_by_keys
from loupe.runtime import resolve_output_folder, ensure_min_partitions
from loupe.sources.tables import load_table

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"
_GOOD_QUALITY_THRESHOLD = 0.7


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a digest of standard spans, all spans, and redacted text."""
    redacted_df = redact_personal_data(
        ensure_min_partitions(load_table(spark, data_dir, "documents")),
        seed_model(spark),
    )
    standard_spans = F.filter("spans", lambda span: span["standard"])
    return redacted_df.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(standard_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(_format_spans(standard_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        "redacted",
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    deduped_df = dedup_lines(load_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "kept_text")


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new directory, read them back, and return each page's record metadata."""
    archive_dir = resolve_output_folder(spark, "page-archive", output_dir)
    write_warc(load_table(spark, data_dir, "pages"), archive_dir)
    page_id_header = PAGE_ID_HEADER.lower()
    return resolve_revisits(read_warc(spark, archive_dir)).select(
        col("headers")[page_id_header].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_headers")[page_id_header].cast("long").alias("refers_to"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to a tenth of the item length."""
    flagged_df = find_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "bigint(array_min(leaks.edits)) AS fewest_edits",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels for three quarters of the IDs."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels_df = (
        load_table(spark, data_dir, "labels")
        .filter(f"NOT ({_HOLDOUT_CONDITION})")
        .select("doc_id", "quality")
    )
    scored_df = fit_quality_model(
        attach_columns(docs, train_labels_df, ["doc_id"], "inner")
    ).score(docs)
    return scored_df.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {_GOOD_QUALITY_THRESHOLD}D) AS predicted",
    )


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    components_df = simhash_components(load_table(spark, data_dir, "documents"))
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in an even interleaving of all sources, downweighting the largest sources."""
    schedule_df = schedule_documents(load_table(spark, data_dir, "documents"))
    return schedule_df.select(
        col("document.id").alias("doc_id"), *schedule_df.columns[1:]
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its Dice coefficient, and all detected licenses."""
    return scan_licenses(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license",
        "get(licenses, 0).dice AS dice",
        "array_join(licenses.license, ',') AS licenses",
    )


def document_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that are duplicated in the corpus, and return removal counts and the remaining text.

    The digest covers the remaining bytes. In ``kept_text``, partially removed characters are replaced with U+FFFD.
    """
    return dedup_substrings(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "make_valid_utf8(string(kept_bytes)) AS kept_text",
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, similarity to trusted documents, and whether it passes the filter."""
    docs = load_table(spark, data_dir, "documents")
    evaluated_df = apply_quality_rules(
        docs, select_trusted_documents(docs, load_table(spark, data_dir, "labels"))
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ID and text of documents labelled as high quality."""
    return select_by_keys(
        docs.select("doc_id", "text"),
        labels.filter(col("quality") == 1).select("doc_id"),
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then start offset."""
    ordered_spans = concat(*(_filter_spans_by_kind(spans, kind) for kind in KINDS))
    formatted_spans = transform(
        ordered_spans,
        lambda span: format_string(
            "%s:%d:%d", span["kind"], span["start"], span["end"]
        ),
    )
    return array_join(formatted_spans, ",")
