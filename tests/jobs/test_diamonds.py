import math

import numpy as np
import pandas as pd
import pytest

from loupe.plans import diamonds
from tests.helpers import run_sql_to_pandas, to_pandas


@pytest.fixture(scope="module")
def listings(data_dir):
    return run_sql_to_pandas(data_dir, "FROM diamonds ORDER BY stone_id").set_index(
        "stone_id"
    )


def test_appraisal_listing_joins_match_pandas(spark, data_dir, listings):
    appraisals = (
        run_sql_to_pandas(data_dir, "FROM appraisals")
        .drop_duplicates("appraisal_id")
        .set_index("appraisal_id")
    )
    expected = (
        (appraisals["stone_id"].map(listings["price"]) - appraisals["price_estimate"])
        .dropna()
        .sort_index()
    )
    actual = to_pandas(
        diamonds.appraisal_residuals(spark, data_dir), "appraisal_id"
    ).set_index("appraisal_id")
    pd.testing.assert_series_equal(
        actual["residual"].dropna(), expected, check_names=False
    )
    coverage = to_pandas(
        diamonds.diamond_appraisal_coverage(spark, data_dir), "stone_id"
    )
    expected_counts = (
        appraisals["stone_id"].value_counts().reindex(listings.index, fill_value=0)
    )
    assert coverage["appraisal_count"].tolist() == expected_counts.tolist()
