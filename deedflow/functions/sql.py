"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names; useful with ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns in order, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into downstream filters, but never a generator's output.
    """
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(f"explode(array({expression}))"))
    return df


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(numbers: str) -> str:
    """Compute the inclusive prefix sums of an integer array with an O(n log n) Hillis-Steele scan."""
    scan_step = "transform(partial, (number, place) -> number + coalesce(get(partial, place - shiftleft(1, level)), 0))"
    scan = f"aggregate(sequence(0, int(log2(size(numbers) - 0.5))), numbers, (partial, level) -> {scan_step})"
    return let("numbers", numbers, f"if(size(numbers) > 1, {scan}, numbers)")


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )


def array(elements: Iterable[object], element_type: str | None = None) -> str:
    """Build an array of expressions or integers. Pass ``element_type`` if it may be empty."""
    array_expr = f"array({', '.join(map(str, elements))})"
    return (
        f"cast({array_expr} AS array<{element_type}>)" if element_type else array_expr
    )


def first_matching_label(
    conditions: dict[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression returning the label of the first true condition, else ``otherwise`` or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else text(otherwise)} END"
    )


def text(value: str) -> str:
    """Build a string literal. ``${`` is also escaped to prevent Spark's variable substitution."""
    return "'{}'".format(
        value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    )


def double(value: float) -> str:
    """Build a double literal; Spark would parse a bare number with a decimal point as a decimal."""
    return f"double('{float(value)!r}')"
