import math

import numpy as np
import pytest

from loupe import functions
from loupe.functions.sql import literal, quote_identifier
from tests.helpers import INF, NAN, table


def apply_column_function(spark, data_type, values, column_fn):
    return [
        row[0]
        for row in table(spark, f"v {data_type}", *values)
        .select(column_fn("v"))
        .collect()
    ]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "+8": 8.0,
        "3504.": 3504.0,
        ".5": 0.5,
        "2E3": 2000.0,
        "-1e-2": -0.01,
        "007": 7.0,
    }
    invalid_inputs = [
        "?",
        "abc",
        "1d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        " 1",
        "1\n",
        "1e999",
        "1,5",
        ".",
        "",
        "e5",
        "١٢",
        None,
    ]
    assert apply_column_function(
        spark, "string", [*valid_cases, *invalid_inputs], functions.parse_decimal
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_digits_enforces_max_length(spark):
    tokens = ["0042", "999999999", "1234567890", "+1", "1.0", ""]
    assert (
        apply_column_function(
            spark, "string", tokens, lambda v: functions.parse_digits(v, 9)
        )
        == [42, 999999999] + [None] * 4
    )


def test_finite_converts_nan_and_infinity_to_null(spark):
    assert apply_column_function(
        spark, "double", [1.5, NAN, INF, -INF, None], functions.finite
    ) == [1.5, None, None, None, None]


def test_round_half_even_matches_numpy(spark):
    values = [1.015, 0.125, 0.135, -2.675, 2.5]
    assert apply_column_function(
        spark, "double", values, lambda v: functions.round_half_even(v, 2)
    ) == list(np.round(values, 2))


def test_seeded_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    samples = np.array(
        spark.range(5000)
        .select(*(functions.seeded_uniform(salt, "id") for salt in "ab"))
        .collect()
    )
    assert 0 <= samples.min() and samples.max() < 1
    assert np.histogram(samples[:, 0], 5, (0, 1))[0] == pytest.approx(
        [1000] * 5, abs=120
    )
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.06


def test_sql_identifiers_and_literals_are_escaped(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "💎",
        0.1 + 0.2,
        2**62,
        -3,
        True,
        None,
    ]
    result_df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS {quote_identifier('a.`b` %')}" for value in values)
    )
    assert list(result_df.first()) == values
    assert result_df.columns[0] == "a.`b` %"
