"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_BIGINT = 2**63 - 1


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword name."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sql_list(values: Iterable[object]) -> str:
    """Format values as a comma-separated SQL list."""
    return ", ".join(f"{value}" for value in values)


def first_failed_check(**checks: str) -> str:
    """Return the name of the first check whose failure condition is true, or 'OK'."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in checks.items()
    )
    return f"CASE {cases} ELSE 'OK' END"


def floor_to(value: str, multiple: int) -> str:
    """Round the integer `value` to a multiple of `multiple`, towards negative infinity."""
    return f"({value} - pmod({value}, {multiple}))"
