from dataclasses import replace

import numpy as np
import pytest

from loupe.errors import ModelError
from loupe.ml import neural
from loupe.runtime import BROADCAST_BYTES
from tests.helpers import NAN, assert_same_rows, table

IMAGE_SHAPE = (3, 8, 8)
SAVED_MODEL_SCHEMA = """network_id bigint, hidden_weights array<double>, hidden_bias array<double>,
           output_weights array<double>, output_bias array<double>"""


@pytest.mark.parametrize(
    "saved, problem",
    [
        ([], "absent"),
        ([(1, [0.0] * 2, [0.0], [0.0] * 2, [0.0] * 2)], "ill-shaped"),
        ([(1, [0.0] * 3, [0.0], [0.0] * 2, [0.0] * 3)], "ill-shaped"),
        ([(1, [0.0, NAN, None], [0.0], [0.0] * 2, [0.0] * 2)], "ill-shaped"),
    ],
)
def test_scoring_with_missing_or_malformed_network_raises(spark, saved, problem):
    with pytest.raises(ModelError, match=problem):
        neural.score_with_saved(
            table(spark, "pixels binary", bytes(3)),
            table(spark, SAVED_MODEL_SCHEMA, *saved),
            None,
            2,
            (3, 1, 1),
        )


@pytest.mark.parametrize("limit", ["0", "100000"])
def test_saved_network_evaluation_is_independent_of_broadcast_limit(
    spark, configured, limit
):
    images_df = table(
        spark, "label int, pixels binary", (0, bytes(3)), (1, bytes(3)), (1, bytes(3))
    )
    biases = {7: [0.0, 0.0], 8: [0.0, 900.0], 9: [0.0, 1.0]}
    networks_df = table(
        spark,
        SAVED_MODEL_SCHEMA,
        *[
            (key, [0.0] * 3 * key, [0.0] * key, [0.0] * 2 * key, bias)
            for key, bias in biases.items()
        ]
    )
    with configured({BROADCAST_BYTES: limit}):
        result = neural.evaluate_saved(images_df, "label", networks_df, 2, (3, 1, 1))
    losses = np.log([2, 1, 1 + np.e]) + [0, 300, -2 / 3]
    expected = [
        (7, 3, losses[0], 1 / 3, True, False),
        (8, 3, losses[1], 2 / 3, True, True),
        (9, 3, losses[2], 2 / 3, False, False),
    ]
    assert_same_rows(result, expected)
