"""Batch inference with externally trained dense networks stored as table rows.

Each row holds ``network_id`` and the flattened, row-major ``hidden_weights``, ``hidden_bias``,
``output_weights`` and ``output_bias`` of a network with one ReLU hidden layer. Shapes and sizes are
validated in Spark before any weights are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from loupe.errors import ModelError, SizeLimitError
from loupe.ml.neural.checkpoints import mark_improvements
from loupe.operators.images import batch_score
from loupe.operators.metrics import evaluate_logits
from loupe.operators.pixels import IMAGE_SHAPE, Shape
from loupe.runtime import (
    BROADCAST_BYTES,
    collect_bounded,
    create_local_table,
    get_setting,
)

MAX_NETWORKS = 10_000
MAX_NETWORK_BYTES = 128 << 20
_PARAMETER_COLUMNS = ("hidden_weights", "hidden_bias", "output_weights", "output_bias")


def score_with_saved(
    images: DataFrame,
    networks: DataFrame,
    network_id: int | None = None,
    classes: int = 10,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Add double-precision ``logits`` from one saved network, by default the latest."""
    candidates_df = (
        networks
        if network_id is None
        else networks.filter(col("network_id") == network_id)
    )
    sizes = _validate_network_sizes(candidates_df, classes, shape, latest_only=True)
    if not sizes:
        raise ModelError("The saved network is absent.")
    return _add_logits(images, networks, list(sizes), classes, shape)


def evaluate_saved(
    images: DataFrame,
    label: str,
    networks: DataFrame,
    classes: int = 10,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Return ``(network_id, n, loss, accuracy, improved, is_best)`` for every saved network, in save order.

    Networks are batched up to the broadcast size limit, and each batch is scored in one pass over the images.
    """
    spark = images.sparkSession
    sizes = _validate_network_sizes(networks, classes, shape)
    metrics = dict.fromkeys(sizes, (0, None, None))
    for batch_ids in _batch_ids_by_size(sizes, get_setting(spark, BROADCAST_BYTES)):
        slices = ", ".join(
            f"{network_id}L, slice(logits, {1 + classes * index}, {classes})"
            for index, network_id in enumerate(batch_ids)
        )
        scored_df = _add_logits(images, networks, batch_ids, classes, shape)
        per_network_df = scored_df.select(
            label, expr(f"stack({len(batch_ids)}, {slices}) AS (network_id, logits)")
        )
        for row in collect_bounded(
            evaluate_logits(per_network_df, label, by=["network_id"]),
            len(batch_ids),
            "scores",
        ):
            metrics[row.network_id] = (row.n, row.loss, row.accuracy)
    improvement_flags = mark_improvements(
        [accuracy for _, _, accuracy in metrics.values()]
    )
    rows = [
        (network_id, *metrics[network_id], *flags)
        for network_id, flags in zip(metrics, improvement_flags)
    ]
    schema = "network_id bigint, n bigint, loss double, accuracy double, improved boolean, is_best boolean"
    return create_local_table(spark, rows, schema)


def _validate_network_sizes(
    networks: DataFrame, classes: int, shape: Shape, latest_only: bool = False
) -> dict[int, int]:
    """Return each network's size in bytes, ordered by ID. Raise if one has an invalid shape or is too large."""
    hidden_units = "size(hidden_bias)"
    shape_check = f"""{hidden_units} > 0 AND size(hidden_weights) = {hidden_units} * {math.prod(shape)}L
        AND size(output_weights) = {hidden_units} * {classes} AND size(output_bias) = {classes}"""
    sizes_df = networks.selectExpr(
        "network_id",
        f"8L * ({' + '.join(f'size({column})' for column in _PARAMETER_COLUMNS)}) AS bytes",
        f"{shape_check} AS well_shaped",
    )
    ordered_df = (
        sizes_df.orderBy(desc("network_id")).limit(1)
        if latest_only
        else sizes_df.orderBy("network_id")
    )
    rows = collect_bounded(ordered_df, MAX_NETWORKS, "saved networks")
    for row in rows:
        if not row.well_shaped:
            raise ModelError(f"Saved network {row.network_id} is ill-shaped.")
        if row.bytes > MAX_NETWORK_BYTES:
            raise SizeLimitError(
                f"Saved network {row.network_id} has more than {MAX_NETWORK_BYTES:,} bytes."
            )
    return {row.network_id: row.bytes for row in rows}


def _batch_ids_by_size(sizes: dict[int, int], max_bytes: int) -> Iterator[list[int]]:
    batch_ids, batch_bytes = [], 0
    for network_id, size in sizes.items():
        if batch_ids and batch_bytes + size > max_bytes:
            yield batch_ids
            batch_ids, batch_bytes = [], 0
        batch_ids.append(network_id)
        batch_bytes += size
    if batch_ids:
        yield batch_ids


def _add_logits(
    images: DataFrame,
    networks: DataFrame,
    network_ids: Sequence[int],
    classes: int,
    shape: Shape,
) -> DataFrame:
    """Add a ``logits`` column that concatenates the logits of the given networks in ID order."""
    table = (
        networks.filter(col("network_id").isin(*network_ids))
        .toArrow()
        .sort_by("network_id")
    )
    weights = [
        [np.array(table[column][row].values, float) for column in _PARAMETER_COLUMNS]
        for row in range(len(network_ids))
    ]
    if not all(
        np.isfinite(parameter).all() for network in weights for parameter in network
    ):
        raise ModelError(
            "A saved network is ill-shaped: it has missing or infinite weights."
        )
    broadcast_weights = images.sparkSession.sparkContext.broadcast(weights)

    def predict(batch: np.ndarray) -> np.ndarray:
        inputs = batch.reshape(len(batch), -1)
        logits = [
            np.maximum(
                inputs @ hidden_weights.reshape(len(hidden_bias), -1).T + hidden_bias, 0
            )
            @ output_weights.reshape(classes, -1).T
            + output_bias
            for hidden_weights, hidden_bias, output_weights, output_bias in broadcast_weights.value
        ]
        return np.hstack(logits)

    return batch_score(images, lambda: predict, shape)
