"""Interleave sources in target proportions using proportionally fair (Pfair) scheduling.

Each source is randomly ordered and split into equal-sized blocks. For a source with share ``w``, block ``j``
(zero-based) is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``. Each slot is assigned to the
released block with the earliest deadline, so every source stays less than one block from its share after any number of
slots. With integer weights the schedule is periodic, so one period is computed and document slots follow arithmetically.
"""

import math
from collections.abc import Hashable, Mapping
from statistics import median_high

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loupe.functions.sql import as_column
from loupe.llm.pfair import pfair_turns
from loupe.llm.texts import attach_results, document_key, text_or_empty
from loupe.operators.ordering import running_totals
from loupe.runtime import collect_bounded, create_local_table
from loupe.scratch import stored

MAX_SOURCES = 100_000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Hashable, int] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_size: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Add each document's position in the mix, given by the last five columns of :func:`schedule_documents`.

    Existing columns with those names are overwritten. Duplicate rows are scheduled once and share the same position.
    """
    schedule = schedule_documents(docs, weights, key, text, source, block_size, seed)
    positions = schedule.select(
        struct("document", "source").alias("entry"), *schedule.columns[-5:]
    )
    join_key = struct(
        document_key(key, text).alias("document"), as_column(source).alias("source")
    )
    return attach_results(
        docs,
        join_key,
        positions,
        lambda row: {name: row[name] for name in positions.columns[1:]},
    )


def schedule_documents(
    docs: DataFrame,
    weights: Mapping[Hashable, int] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_size: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Return ``(document, source, size, target_share, block, slot, offset, selected)`` without shuffling any text.

    ``weights`` maps sources to integers and defaults to the :func:`tempered_quotas` of the corpus. Sizes are in
    characters. A document belongs to the ``block`` in which it starts, at ``offset``, so ordering by ``(slot, offset)``
    produces the mix. A document longer than a block also consumes its source's next turns. The mix ends when a source
    has no block left for its turn; later documents are not ``selected``. With the default weights, each source
    contributes at least its quota.

    NULL is treated as a regular source. Sources without a positive weight get no slots, and weights for sources without
    documents are ignored. NULL and empty texts have size 1. Duplicate rows count as one document. Deadline ties are
    broken by source sort order, and empty input returns an empty DataFrame.
    """
    size = greatest(length(text_or_empty(text)), lit(1)).cast("long")
    doc_sizes = docs.select(document_key(key, text), as_column(source), size).toDF(
        "document", "source", "size"
    )
    doc_sizes = stored(doc_sizes.distinct(), "document-sizes")
    block_counts_df = (
        doc_sizes.groupBy("source")
        .agg(expr(f"(sum(size) + {block_size - 1}) DIV {block_size}"))
        .orderBy("source")
    )
    block_counts = dict(collect_bounded(block_counts_df, MAX_SOURCES, "sources"))
    target_weights = tempered_quotas(block_counts) if weights is None else weights
    source_names = [name for name in block_counts if target_weights.get(name, 0) > 0]
    weight_gcd = math.gcd(*(target_weights[name] for name in source_names))
    reduced_weights = [int(target_weights[name]) // weight_gcd for name in source_names]
    period = sum(reduced_weights)

    schema = (
        StructType()
        .add("name", doc_sizes.schema["source"].dataType)
        .add("number", "long")
        .add("weight", "long")
    )
    rows = [
        (name, index, reduced_weights[index], block_counts[name])
        for index, name in enumerate(source_names)
    ]
    sources = create_local_table(docs.sparkSession, rows, schema.add("supply", "long"))
    turns = pfair_turns(
        docs.sparkSession,
        reduced_weights,
        [block_counts[name] + 1 for name in source_names],
    )
    first_missing_blocks = _assign_slots(
        sources.withColumnRenamed("supply", "block"), turns, period
    )
    end_slot = first_missing_blocks.agg(F.min("slot")).first()[0] or 0

    sort_keys = [xxhash64(lit(seed), "document"), "document"]
    with_blocks = running_totals(
        doc_sizes, sort_keys, ["size"], by=["source"]
    ).selectExpr(
        "document",
        "source",
        "size",
        f"size_before DIV {block_size} AS block",
        f"size_before % {block_size} AS offset",
    )
    with_weights = with_blocks.join(
        broadcast(sources), col("source").eqNullSafe(col("name")), "left"
    )
    return _assign_slots(with_weights, turns, period).select(
        "document",
        "source",
        "size",
        coalesce(col("weight") / max(period, 1), lit(0.0)).alias("target_share"),
        "block",
        "slot",
        "offset",
        coalesce(col("slot") < end_slot, lit(False)).alias("selected"),
    )


def tempered_quotas(
    block_counts: Mapping[Hashable, int], exponent: float = 0.5
) -> dict[Hashable, int]:
    """Return each source's block quota, downsampling sources above the median to ``median * (n / median) ** exponent``."""
    median = median_high(block_counts.values()) if block_counts else 1
    return {
        name: min(n, math.floor(median * (n / median) ** exponent))
        for name, n in block_counts.items()
    }


def _assign_slots(blocks: DataFrame, turns: DataFrame, period: int) -> DataFrame:
    """Add the ``slot`` of each ``block``, based on its source's index (``number``) and ``weight``."""
    with_turns = blocks.withColumn("turn", expr("block % weight")).join(
        turns, ["number", "turn"], "left"
    )
    return with_turns.withColumn(
        "slot", expr(f"block DIV weight * {period} + turn_slot")
    )
