"""Helpers for comparing Spark results with independent reference results."""

import inspect
import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

import loupe
from loupe.catalog import JOBS
from loupe.runtime import create_local_table

SQL_FILES = {
    file.stem: file for file in sorted(Path(loupe.__file__).parent.rglob("*.sql"))
}
NAN, INF = float("nan"), float("inf")


class JobRun(NamedTuple):
    """A job's result, executed plan and output directory."""

    result: pa.Table
    plan: str
    output: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.result.to_pandas()


def run_jobs(spark, job_names, data_dir: str, folder: Path) -> Callable[[str], JobRun]:
    """Run jobs concurrently and return a function that looks up a job's run by name or re-raises its exception."""

    def run_job(name: str) -> JobRun:
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        df = JOBS[name](
            spark,
            data_dir,
            **({"output_dir": str(folder / name)} if writes_output else {}),
        )
        return JobRun(
            df.toArrow(),
            df._jdf.queryExecution().executedPlan().toString(),
            folder / name,
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in job_names}
    return lambda name: futures[name].result()


def table(spark, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from row tuples. Single-column rows may be passed as scalars."""
    return create_local_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def from_pandas(spark, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def read_job_sql(job: str) -> str:
    return SQL_FILES[job].read_text(encoding="utf-8")


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(
            list(zip(*(column.to_pylist() for column in side.columns)))
            for side in (actual, expected)
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual = map(tuple, actual.collect()) if isinstance(actual, DataFrame) else actual
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_is_close, a, b))
    ]
    assert mismatches[:3] == []


def read_report(folder) -> pd.DataFrame:
    """Read the part files of a job's CSV report into one pandas DataFrame."""
    return pd.concat(
        [pd.read_csv(file) for file in sorted(Path(folder).glob("part-*"))],
        ignore_index=True,
    )


def read_summary(folder) -> dict:
    """Read a job's single-record JSON summary."""
    (file,) = Path(folder).glob("part-*")
    return json.loads(file.read_text())


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return non_float_keys + [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
