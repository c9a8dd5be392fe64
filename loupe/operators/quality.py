"""Data quality profiling and validation. These operators do not repair data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loupe.errors import DataQualityError
from loupe.functions.sql import (
    all_of,
    to_columns,
    is_present,
    literal,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.cleaning import complete_cases, nullify_non_finite
from loupe.operators.reshape import aggregate_to_long, melt
from loupe.operators.rules import Rule
from loupe.runtime import collect_bounded

_MAX_CHECKS = 10_000
_TYPES_BY_KIND = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class TableContract:
    """A data contract: expected column types (see :func:`column_kind`), row-level rules, and no duplicate rows.

    ``key`` is excluded from duplicate detection. ``rows`` is the optional expected row count.
    """

    kinds: Mapping[str, str]
    rules: Sequence[Rule]
    key: str | None = None
    rows: int | None = None


def column_kind(data_type: DataType) -> str:
    """Classify a type as ``integer``, ``float``, ``text`` or ``timestamp``, falling back to Spark's type name."""
    return next(
        (
            kind
            for kind, types in _TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        ),
        data_type.typeName(),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Compute ``(column_name, kind, total_rows, missing, missing_pct)`` for every column in a single pass."""
    profile_exprs = {
        field.name: f"""struct({literal(column_kind(field.dataType))} AS kind, count(*) AS total_rows,
                               count_if(NOT {is_present(df, field.name)}) AS missing)"""
        for field in df.schema
    }
    return aggregate_to_long(df, profile_exprs, name="column_name").selectExpr(
        "column_name",
        "_value.*",
        "try_divide(100D * _value.missing, _value.total_rows) AS missing_pct",
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row of ``(row_count, column_count, missing_cells, incomplete_rows)``."""
    missing_count_expr = " + ".join(
        f"int(NOT {is_present(df, name)})" for name in df.columns
    )
    return df.selectExpr(f"{missing_count_expr} AS gaps").selectExpr(
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        "coalesce(sum(gaps), 0) AS missing_cells",
        "count_if(gaps > 0) AS incomplete_rows",
    )


def missing_by_group(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``(by..., feature, n, missing, missing_rate)``, excluding rows with a missing group key."""
    count_exprs = {
        name: f"struct(count(*) AS n, count_if(NOT {is_present(df, name)}) AS missing)"
        for name in cols
    }
    return aggregate_to_long(complete_cases(df, by), count_exprs, by).selectExpr(
        *quote_identifiers(by),
        "feature",
        "_value.*",
        "_value.missing / _value.n AS missing_rate",
    )


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting ``duplicates`` on ``cols``, excluding first occurrences. Missing values compare equal."""
    return _group_identical_rows(df, df.columns if cols is None else cols).selectExpr(
        "coalesce(sum(_copies - 1), 0) AS duplicates"
    )


def find_duplicate_groups(
    df: DataFrame, cols: Sequence[str], key: str, source_col: str
) -> DataFrame:
    """Return ``(first_key, repeats, sources)`` for each group of rows that are duplicates on ``cols``.

    ``sources`` counts the distinct values of ``source_col`` in the group.
    """
    agg_exprs = to_columns(
        f"min({quote_identifier(key)}) AS first_key",
        "count(*) - 1 AS repeats",
        f"count(DISTINCT {quote_identifier(source_col)}) AS sources",
    )
    groups = nullify_non_finite(df).groupBy(*quote_identifiers(cols)).agg(*agg_exprs)
    return groups.filter("repeats > 0").select("first_key", "repeats", "sources")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(feature, level, n)`` for each distinct non-missing value, cast to string without normalization."""
    string_exprs = {
        name: f"IF({is_present(df, name)}, string({quote_identifier(name)}), NULL)"
        for name in cols
    }
    levels_df = melt(df, string_exprs, value="level").filter("level IS NOT NULL")
    return levels_df.groupBy("feature", "level").agg(F.expr("count(*) AS n"))


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(check_name, violations, passed)`` for each rule. A row can violate multiple rules."""
    return _aggregate_checks(
        nullify_non_finite(df),
        {rule.name: f"count_if({rule.violation})" for rule in rules},
    )


def require_columns(df: DataFrame, expected_kinds: Mapping[str, str]) -> None:
    """Raise ``DataQualityError`` unless every listed column exists and has the expected :func:`column_kind`."""
    actual_kinds = {field.name: column_kind(field.dataType) for field in df.schema}
    mismatches = [
        f"{name} should be {kind} but is {actual_kinds.get(name, 'absent')}"
        for name, kind in expected_kinds.items()
        if actual_kinds.get(name) != kind
    ]
    if mismatches:
        raise DataQualityError("Unexpected columns: " + "; ".join(mismatches))


def check_contract(
    df: DataFrame, contract: TableContract, strict: bool = False
) -> DataFrame:
    """Return ``(check_name, violations, passed)`` for each contract rule, ``duplicates`` and any expected ``row_count``.

    Missing or mistyped columns always raise ``DataQualityError``; other failures raise only if ``strict``.
    """
    require_columns(df, contract.kinds)
    value_cols = [name for name in contract.kinds if name != contract.key]
    aliases = {
        rule.name: f"_broken_{index}" for index, rule in enumerate(contract.rules)
    }
    distinct_df = _group_identical_rows(
        df,
        value_cols,
        *(f"count_if({r.violation}) AS {aliases[r.name]}" for r in contract.rules),
    )
    violation_exprs = {name: f"sum({alias})" for name, alias in aliases.items()} | {
        "duplicates": "sum(_copies - 1)"
    }
    if contract.rows is not None:
        violation_exprs["row_count"] = (
            f"abs(coalesce(sum(_copies), 0) - {contract.rows})"
        )
    checks = _aggregate_checks(distinct_df, violation_exprs)
    return enforce_checks(checks) if strict else checks


def check_split(source_df: DataFrame, splits_df: DataFrame, key: str) -> DataFrame:
    """Check that ``splits_df``, the union of all splits, contains every ``key`` of ``source_df`` exactly once."""
    tagged_keys = source_df.selectExpr(
        f"{quote_identifier(key)} AS key", "1 AS given", "0 AS kept"
    ).union(splits_df.selectExpr(quote_identifier(key), "0", "1"))
    key_counts = tagged_keys.groupBy("key").agg(
        *to_columns("sum(given) AS given", "sum(kept) AS kept")
    )
    return _aggregate_checks(
        key_counts,
        {
            "splits_disjoint": "count_if(kept > 1)",
            "splits_complete": "count_if(given * kept = 0)",
        },
    )


def check_prepared(
    source_df: DataFrame,
    prepared_df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    scaled_cols: Sequence[str],
    is_train: str,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Check that no rows were dropped or duplicated, features are finite, and scaled training means are zero.

    ``is_train`` is a SQL condition selecting the rows that the scaler was fitted on.
    """
    tolerance_sql = literal(tolerance)
    nonzero_mean_exprs = (
        f"int(coalesce(abs(avg(IF({is_train}, {name}, NULL))), 0) > {tolerance_sql})"
        for name in quote_identifiers(scaled_cols)
    )
    violation_exprs = {
        "features_finite": f"count_if(NOT {all_of(is_present(prepared_df, name) for name in feature_cols)})",
        "training_means_zero": " + ".join(["0 * count(*)", *nonzero_mean_exprs]),
    }
    return check_split(source_df, prepared_df, key).union(
        _aggregate_checks(prepared_df, violation_exprs)
    )


def enforce_checks(checks: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` listing any failed checks; otherwise return ``checks`` unchanged."""
    failed_checks = collect_bounded(
        checks.filter("NOT passed"), _MAX_CHECKS, "failed checks"
    )
    if failed_checks:
        details = ", ".join(
            f"{check.check_name} ({check.violations:,})" for check in failed_checks
        )
        raise DataQualityError(f"Failed checks: {details}")
    return checks


def _group_identical_rows(
    df: DataFrame, cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return (
        nullify_non_finite(df)
        .groupBy(*quote_identifiers(cols))
        .agg(*to_columns("count(*) AS _copies", *agg_exprs))
    )


def _aggregate_checks(df: DataFrame, violation_exprs: Mapping[str, str]) -> DataFrame:
    total_exprs = {
        name: f"bigint(coalesce({expr}, 0))" for name, expr in violation_exprs.items()
    }
    return aggregate_to_long(df, total_exprs, name="check_name").selectExpr(
        "check_name", "_value AS violations", "_value = 0 AS passed"
    )
