import math

import numpy as np
import pandas as pd
import pytest

from loupe.plans.vehicles import vehicle_prepare
from tests.helpers import (
    read_report,
    read_summary,
    run_sql_to_pandas,
    read_job_sql,
    to_pandas,
)

NUMERIC_COLUMNS = ["displacement", "horsepower", "weight", "acceleration", "model_year"]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_vehicle_prepare_matches_pandas_on_same_split(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    actual = to_pandas(vehicle_prepare(spark, folder, str(tmp_path)), "line_id")
    records = run_sql_to_pandas(
        folder,
        f"FROM ({read_job_sql('vehicle_text_ingest')}) WHERE status = 'ok' ORDER BY line_id",
    )
    assert actual["line_id"].equals(records["line_id"]) and actual[
        "row_id"
    ].tolist() == list(range(1, len(records) + 1))
    is_train = actual["split"] == "train"
    assert (~is_train).sum() == math.ceil(len(records) / 5)

    imputed = records[NUMERIC_COLUMNS].fillna(
        records[NUMERIC_COLUMNS][is_train].median()
    )
    scaled = (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
    one_hot = [
        records[name] == level
        for name in ("cylinders", "origin")
        for level in sorted(set(records[name][is_train]))
    ]
    expected = np.column_stack([scaled, *one_hot, records["horsepower"].isna()])
    np.testing.assert_allclose(np.stack(actual["features"]), expected, atol=1e-10)

    raw = records[NUMERIC_COLUMNS[:4]]
    q1 = raw[is_train].quantile(0.25)
    q3 = raw[is_train].quantile(0.75)
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    assert actual["is_outlier"].equals(
        ((raw < q1 - iqr_margin) | (raw > q3 + iqr_margin)).any(axis=1)
    )

    cleaned = pd.read_parquet(tmp_path / "cleaned").sort_values(
        "row_id", ignore_index=True
    )
    assert cleaned["horsepower"].equals(imputed["horsepower"]) and cleaned[
        "car_name_raw"
    ].equals(records["car_name"])
    assert (
        sorted(pd.read_parquet(tmp_path / "features/split=train")["row_id"])
        == actual["row_id"][is_train].tolist()
    )
    audit = read_summary(tmp_path / "audit_summary")
    assert audit["names_changed"] == len(read_report(tmp_path / "name_corrections")) > 0
    assert audit["raw_text"]["all"]["lines"] == len(records) + len(
        pd.read_parquet(tmp_path / "quarantine")
    )
    assert all(check["passed"] for check in audit["checks"])
