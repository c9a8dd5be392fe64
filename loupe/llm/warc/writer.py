"""Write pages as WARC records, deduplicating repeated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)

from loupe.functions.sql import as_column
from loupe.llm.texts import text_or_empty
from loupe.operators.joins import attach_columns
from loupe.scratch import stored

PAGE_ID_HEADER = "Loupe-Page-ID"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to a new ``folder``, with one uncompressed archive per task.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest key is written as the
    response and the rest as revisits of it. Spark's writer commits the files, so task retries leave no duplicates.

    A NULL payload is written as empty, a NULL URL as ``about:blank``, and whitespace or control characters in a URL as
    ``%20``. A row with a NULL key is always a response. Duplicate rows produce duplicate records, other columns are
    ignored, and an empty DataFrame produces a folder with no records.
    """
    df = pages.select(
        as_column(key_col).alias("page"),
        as_column(url_col).alias("url"),
        text_or_empty(payload_col).alias("payload"),
    )
    # Small payloads use the page key as their join key, so they neither match each other nor skew one partition.
    dedup_condition = (
        f"octet_length(payload) >= {min_revisit_bytes} AND page IS NOT NULL"
    )
    df = df.selectExpr(
        "*",
        f"IF({dedup_condition}, unhex(sha2(payload, 256)), binary(string(page))) AS content",
    )
    key_bounds = F.max("page").alias("original"), F.min("page").alias("least")
    originals = df.filter(dedup_condition).groupBy("content").agg(*key_bounds)
    originals = stored(
        originals.filter("original != least").drop("least"), "repeated-payloads"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    attach_columns(df, originals, ["content"]).select(
        _format_record(warc_date)
    ).write.text(folder, "none", _RECORD_END)


def _format_record(warc_date: str) -> Column:
    is_revisit = col("original") != col("page")
    block = concat(lit(_HTTP_HEADER), when(is_revisit, "").otherwise(col("payload")))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": coalesce(_sanitize_header_value("url"), lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_HEADER: _sanitize_header_value("page"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def _record_id(key_col: str) -> Column:
    """Build a name-based UUID from a page's key and content, so a revisit can derive the ID of its original."""
    digest = md5(concat_ws(":", col(key_col).cast("string"), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_header_value(col_name: str) -> Column:
    return regexp_replace(col(col_name).cast("string"), r"[\x00-\x20\x7F]", "%20")
