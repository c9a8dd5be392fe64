"""Shared input and output helpers for the text operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    ltrim,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loupe.functions.sql import as_column

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WHITESPACE = " \t\n\v\f\r"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing NULL with the empty string."""
    return coalesce(as_column(col_name).cast("string"), lit(""))


def utf8_or_empty(col_name: str) -> Column:
    """Encode a text column as UTF-8, replacing NULL with empty bytes."""
    return text_or_empty(col_name).cast("binary")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return ltrim(text, lit(WHITESPACE)) != ""


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in an array lambda."""
    return transform(array(value), func)[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that sorts by id and is a valid join key even if ids are NULL or shared by several texts."""
    return struct(
        as_column(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("version"),
    )


def map_text_batches(
    text_col: str, func: Callable[[list[bytes]], Iterable], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a batch of UTF-8 texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(texts.to_pylist())), arrow_type)

    return arrow_udf(apply, spark_type)(utf8_or_empty(text_col))


def map_texts(
    text_col: str, func: Callable[[bytes], object], result_type: str
) -> Column:
    """Like :func:`map_text_batches`, but ``func`` takes a single text."""
    return map_text_batches(text_col, lambda texts: map(func, texts), result_type)


def attach_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results``, whose first column is a unique key, to ``docs`` without column name collisions.

    ``build_columns`` receives the matching row as a struct (NULL if unmatched) and returns the columns to add.
    """
    key_col = temp_column_name(docs)
    packed = results.select(
        col(results.columns[0]).alias(key_col),
        struct(*results.columns[1:]).alias(f"{key_col}row"),
    )
    joined = docs.withColumn(key_col, join_key).join(packed, key_col, "left")
    return joined.withColumns(build_columns(col(f"{key_col}row"))).drop(
        key_col, f"{key_col}row"
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name longer than any in ``df``, so it is also safe to use as a prefix."""
    return "key".rjust(max(map(len, df.columns)) + 1, "_")


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches of total size at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
