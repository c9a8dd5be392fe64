"""SQL expression builders for processing a text's spans as an array, without exploding them into rows."""

from collections.abc import Mapping

from loupe.functions.sql import literal


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` expression from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def prefix_scan(combine_fn: str, array_expr: str) -> str:
    """Build an inclusive prefix scan of an array of non-negative numbers, using a SQL function such as ``greatest``.

    Each step doubles the window that an element covers, avoiding the quadratic cost of appending one element at a time.
    """
    step = f"transform(done, (own, place) -> {combine_fn}(own, coalesce(get(done, place - shiftleft(1, step)), 0)))"
    steps = "sequence(0, int(log2(size(numbers) + 1)))"
    return let(
        "numbers", array_expr, f"aggregate({steps}, numbers, (done, step) -> {step})"
    )
