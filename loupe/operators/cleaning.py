"""Column selection, type coercion, filtering and deduplication, with an audit log of removed rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from loupe.functions.numeric import parse_decimal
from loupe.functions.sql import (
    all_of,
    to_columns,
    is_floating,
    is_in,
    is_present,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.joins import attach_columns
from loupe.operators.reshape import aggregate_to_long
from loupe.operators.rules import (
    Bounds,
    Rule,
    combine_rules,
    first_violation,
    within_bounds,
)
from loupe.runtime import materialize


class CleaningResult(NamedTuple):
    """The cleaned rows and a single-row log of removal counts."""

    rows: DataFrame
    log: DataFrame


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns by exact name, in that order."""
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(*quote_identifiers(selected_cols)).withColumnsRenamed(
        dict(rename or {})
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with NULL, the missing-value representation shared by all operators."""
    return df.selectExpr(
        *(
            (
                f"{value_or_null(df, name)} AS {quote_identifier(name)}"
                if is_floating(df, name)
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def nullify_sentinels(
    df: DataFrame, sentinels: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of a sentinel, such as ``?`` or ``NA``, with NULL; by default in all string columns."""
    cols = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if cols is None
        else cols
    )
    return df.withColumns(
        {
            name: expr(
                f"IF({is_in(quote_identifier(name), sentinels)}, NULL, {quote_identifier(name)})"
            )
            for name in cols
        }
    )


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles.

    An unparseable value becomes NULL and sets ``<col>_invalid``, which distinguishes it from a missing value.
    """
    parsed_df = df.withColumns(
        {f"_parsed_{name}": parse_decimal(name) for name in cols}
    )
    parsed_cols = {name: quote_identifier(f"_parsed_{name}") for name in cols}
    return parsed_df.selectExpr(
        *(
            f"{parsed_cols.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        ),
        *(
            f"{quote_identifier(name)} IS NOT NULL AND {parsed_cols[name]} IS NULL AS {quote_identifier(name + '_invalid')}"
            for name in cols
        ),
    )


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no missing values in ``subset``, which defaults to all columns."""
    return df.filter(
        all_of(
            is_present(df, name) for name in (df.columns if subset is None else subset)
        )
    )


def population_sizes(
    df: DataFrame, populations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the number of complete rows for each named set of columns as ``(population, n)``."""
    count_exprs = {
        population: f"count_if({all_of(is_present(df, name) for name in cols)})"
        for population, cols in populations.items()
    }
    return aggregate_to_long(df, count_exprs, name="population").withColumnRenamed(
        "_value", "n"
    )


def add_missing_indicator(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_missing`` as 0 or 1, so that missingness stays visible after imputation."""
    return df.withColumns(
        {f"{name}_missing": expr(f"int(NOT {is_present(df, name)})") for name in cols}
    )


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the rows where all of ``cols`` are positive. Rows with a missing value in ``cols`` are dropped."""
    return complete_cases(df, cols).filter(
        all_of(f"{name} > 0" for name in quote_identifiers(cols))
    )


def filter_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Drop the rows that lie strictly outside any bound. Boundary and missing values are kept."""
    bounds_rules = (
        Rule(
            name,
            f"{is_present(df, name)} AND {within_bounds(name, {name: bounds[name]}).broken}",
        )
        for name in bounds
    )
    return df.filter(f"NOT {combine_rules('bounds', bounds_rules).broken}")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the lowest key and adding the row count as ``copies``.

    NULLs compare equal. Duplicates are aggregated before the shuffle, so frequently repeated rows cause no skew.
    """
    value_cols = quote_identifiers(name for name in df.columns if name != key)
    deduplicated_df = df.groupBy(*value_cols).agg(
        *to_columns(
            f"min({quote_identifier(key)}) AS {quote_identifier(key)}",
            "count(*) AS copies",
        )
    )
    return deduplicated_df.select(quote_identifier(key), "copies", *value_cols)


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the lowest key."""
    value_cols = quote_identifiers(name for name in df.columns if name != key)
    return (
        df.groupBy(*value_cols)
        .agg(F.min(quote_identifier(key)).alias(key))
        .select(*quote_identifiers(df.columns))
    )


def mark_duplicates(
    df: DataFrame, key: str, cols: Sequence[str], name: str = "is_duplicate"
) -> DataFrame:
    """Flag each row whose ``cols`` match those of a row with a lower ``key``, which must be unique.

    The duplicate rows' keys are joined back on ``key``, which avoids join skew. ``df`` is scanned three times,
    twice with only a few columns, and is not shuffled if there are few duplicates.
    """
    first_keys_df = drop_duplicates(
        df.select(*quote_identifiers([key, *cols])), key
    ).select(quote_identifier(key))
    duplicate_keys_df = (
        df.select(quote_identifier(key))
        .join(first_keys_df, [key], "left_anti")
        .withColumn("_repeat", lit(True))
    )
    flagged_df = attach_columns(df, materialize(duplicate_keys_df), [key])
    return flagged_df.selectExpr(
        *quote_identifiers(df.columns),
        f"_repeat IS NOT NULL AS {quote_identifier(name)}",
    )


def clean(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the same rows as :func:`clean_with_log`, without the log. Filters run before the shuffle."""
    return drop_duplicates(
        nullify_non_finite(df).filter(f"NOT {combine_rules('any', rules).broken}"), key
    )


def clean_with_log(df: DataFrame, key: str, rules: Sequence[Rule]) -> CleaningResult:
    """Deduplicate, then drop the rows that violate each rule in order. The rows and log share one shuffle."""
    checked_df = materialize(_apply_rules(df, key, rules))
    return CleaningResult(
        checked_df.filter("_broken IS NULL").select(*quote_identifiers(df.columns)),
        _build_cleaning_log(checked_df, df.columns, rules),
    )


def cleaning_log(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the same log as :func:`clean_with_log`, without the cleaned rows.

    Its columns are ``rows_before``, ``duplicates_removed``, one ``<rule>_removed`` per rule,
    ``missing_cells`` in the retained rows, and ``rows_after``. Every removed row is counted exactly once.
    """
    return _build_cleaning_log(_apply_rules(df, key, rules), df.columns, rules)


def change_log(df: DataFrame, key: str, before: str, after: str) -> DataFrame:
    """Return ``(key, before, after)`` for the rows where the two columns differ, using null-safe comparison."""
    return df.filter(
        f"NOT ({quote_identifier(before)} <=> {quote_identifier(after)})"
    ).select(*quote_identifiers([key, before, after]))


def _apply_rules(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    return deduplicate_with_counts(nullify_non_finite(df), key).withColumn(
        "_broken", first_violation(rules)
    )


def _build_cleaning_log(
    checked_df: DataFrame, cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    missing_cells = " + ".join(
        f"int({name} IS NULL)" for name in quote_identifiers(cols)
    )
    return checked_df.selectExpr(
        "coalesce(sum(copies), 0) AS rows_before",
        "coalesce(sum(copies - 1), 0) AS duplicates_removed",
        *(
            f"count_if(_broken = {literal(rule.name)}) AS {quote_identifier(rule.name + '_removed')}"
            for rule in rules
        ),
        f"coalesce(sum(IF(_broken IS NULL, {missing_cells}, 0)), 0) AS missing_cells",
        "count_if(_broken IS NULL) AS rows_after",
    )
