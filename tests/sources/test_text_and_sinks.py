import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from loupe.sources import sinks, text
from tests.helpers import INF, NAN, read_summary, collect_sorted_rows, table


def test_read_whitespace_table_preserves_quoted_spaces_and_flags_malformed_lines(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        ' 18.0  ?\t"big  car" ': (True, "18.0", "?", "big  car"),
        '1 "2" ""': (True, "1", "2", ""),
        f'1 2 "{"x" * 100_000}"': (True, "1", "2", "x" * 100_000),
        **dict.fromkeys(
            ['1 2 "open', '1 2"3"', '1 "2""3"', "1 2", "1 2 3 4", ""],
            (False, None, None, None),
        ),
    }
    (tmp_path / "cars.data").write_text(
        "".join(f"{line}\n" for line in expected_by_line)
    )
    actual = text.read_whitespace_table(
        spark, str(tmp_path), ["a", "b", "car name"]
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected_by_line


def test_line_numbers_are_preserved_across_input_splits(
    spark, as_if_large, configured, tmp_path
):
    files = {"long": [f"line {n}" * (n % 4) for n in range(300)], "short": ["b", "a"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with configured({"spark.sql.files.maxPartitionBytes": "500"}):
        actual = text.read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert (
        sorted((path.rpartition("/")[2], n, line) for path, n, line in actual)
        == expected
    )


def test_csv_lines_are_parsed_strictly(spark):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        '"a, ""b""",1.5,007': ("ok", 'a, "b"', 1.5, 7),
        '"NA",,""': ("ok", None, None, None),
        ' x ,"2E3",1': ("ok", " x ", 2000.0, 1),
        '"' + 'y""' * 50_000 + '",1,1': ("ok", 'y"' * 50_000, 1.0, 1),
        "x, 1,2": ("bad_number", "x", None, 2),
        "x,1,2.0": ("bad_number", "x", 1.0, None),
        **dict.fromkeys(
            ['x"y,1,2', '"x"y,1,2', '"x,1,2', "x,1", "x,1,2,"],
            ("bad_shape", None, None, None),
        ),
    }
    lines_df = table(spark, "line string", *expected_by_line)
    actual = text.parse_csv_lines(
        lines_df, "line", "name string, size double, n int"
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected_by_line


def test_read_csv_infers_or_enforces_schema_and_renames_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Kunde,"Einkommen, Tsd."\n1,NA\n2,2.5\n')
    inferred_df = text.read_csv(spark, str(tmp_path), names=["id", "income"])
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("income", "double"),
    ] and collect_sorted_rows(inferred_df) == [(1, None), (2, 2.5)]
    (tmp_path / "b.csv").write_text("No,Income\n3,?\n")
    explicit_schema_df = text.read_csv(
        spark, str(tmp_path), ["NA", "?"], schema="id int, income double"
    )
    assert collect_sorted_rows(explicit_schema_df) == [(1, None), (2, 2.5), (3, None)]
    with pytest.raises(PySparkException):
        text.read_csv(spark, str(tmp_path), schema="id int, income double").collect()


@given(
    st.lists(
        st.text(st.sampled_from('",\\\n\r\t #aé💎\x00\ufeff'), max_size=6),
        min_size=150,
        max_size=150,
    )
)
@example([None, "", "NA", "null", " ", '""', "\\N", "a\r\nb", "x" * 50_000])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, texts):
    df = table(
        spark,
        "first string, id int, last string",
        *[(value, n, value) for n, value in enumerate(texts)],
    )
    sinks.write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        sinks.read_written_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_round_trip_preserves_numbers_and_timestamps_and_converts_nan_to_null(
    spark, tmp_path
):
    timestamp = datetime.datetime(2025, 3, 30, 2, 30, 59, 123456)
    rows = [(2**62, 0.1 + 0.2, timestamp), (-1, 5e-324, None), (None, -INF, timestamp)]
    df = table(spark, "n bigint, x double, at timestamp_ntz", *rows, (0, NAN, None))
    sinks.write_csv(df, str(tmp_path))
    assert set(
        collect_sorted_rows(sinks.read_written_csv(spark, str(tmp_path), df.schema))
    ) == {*rows, (0, None, None)}


def test_write_summary_json_overwrites_with_single_nested_record(spark, tmp_path):
    sinks.write_summary_json(spark, {"old": 1}, str(tmp_path))
    sections = {
        "best": {"name": "é", "folds": [0.1 + 0.2, None]},
        "rows": table(spark, "n int", 4),
    }
    sinks.write_summary_json(spark, sections, str(tmp_path))
    assert read_summary(tmp_path) == {"best": sections["best"], "rows": [{"n": 4}]}


def test_export_features_partitions_features_and_target_by_split(spark, tmp_path):
    df = table(
        spark,
        "id int, `a b` double, y double, split string",
        (1, 0.5, 9.0, "train"),
        (2, 1.5, 8.0, "test"),
    )
    sinks.export_features(df, "id", ["a b"], "y", "split", str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/features/split=test")
    ) == [(2, 1.5)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/target/split=train")
    ) == [(1, 9.0)]
