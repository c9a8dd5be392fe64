"""Named row-level data quality rules, shared by cleaning, validation and the streaming jobs.

Rules assume NaN and infinity have been replaced with NULL, e.g. by :func:`~loupe.operators.cleaning.nullify_non_finite`.
Conditions are stored as SQL strings, so rules can be declared as constants before a SparkSession exists.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loupe.functions.sql import (
    Scalar,
    any_of,
    is_in,
    literal,
    quote_identifier,
    quote_identifiers,
)

# Inclusive (lower, upper) bounds per column; ``None`` means unbounded on that side.
Bounds = Mapping[str, tuple[float | None, float | None]]


@dataclass(frozen=True)
class Rule:
    """A named check that a row fails when the SQL condition ``violation`` is true. A NULL result passes."""

    name: str
    violation: str

    @property
    def broken(self) -> str:
        """The violation condition with NULL coalesced to false, so it is safe to negate."""
        return f"coalesce({self.violation}, false)"


def not_null(name: str, cols: Sequence[str]) -> Rule:
    """Require every column to be non-null."""
    return Rule(name, any_of(f"{col} IS NULL" for col in quote_identifiers(cols)))


def positive(name: str, cols: Sequence[str], nullable: bool = False) -> Rule:
    """Require every column to be greater than zero. NULL is a violation unless ``nullable``."""
    return Rule(
        name,
        any_of(
            f"coalesce({col} <= 0, {not nullable})" for col in quote_identifiers(cols)
        ),
    )


def one_of(col: str, allowed: Iterable[Scalar], nullable: bool = False) -> Rule:
    """Require the column to contain an allowed value. NULL is a violation unless ``nullable``."""
    return Rule(
        col,
        f"IF({quote_identifier(col)} IS NULL, {not nullable}, NOT {is_in(quote_identifier(col), allowed)})",
    )


def within_bounds(name: str, bounds: Bounds) -> Rule:
    """Require every column to be within its inclusive bounds. NULL values pass."""
    out_of_bounds = (
        f"{quote_identifier(col)} {operator} {literal(bound)}"
        for col, col_bounds in bounds.items()
        for operator, bound in zip("<>", col_bounds)
        if bound is not None
    )
    return Rule(name, any_of(out_of_bounds))


def combine_rules(name: str, rules: Iterable[Rule]) -> Rule:
    """Combine rules into a single rule that is violated when any of them is."""
    return Rule(name, any_of(rule.violation for rule in rules))


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return a column with the name of the first rule each row violates, or NULL if all rules pass."""
    when_clauses = " ".join(
        f"WHEN {rule.violation} THEN {literal(rule.name)}" for rule in rules
    )
    return expr(f"CASE {when_clauses} END" if when_clauses else "string(NULL)")
