"""Helpers for building SQL expressions and applying them to DataFrames."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def project(df: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select ``columns`` plus one column per named SQL expression."""
    return df.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def aggregate_by(
    df: DataFrame, group_keys: Sequence[str], /, **exprs: str
) -> DataFrame:
    """Group by ``group_keys`` and compute one column per named aggregate expression."""
    return df.groupBy(*group_keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in exprs.items())
    )


def double_literal(value: float) -> str:
    """Format a finite ``value`` as a DOUBLE literal without losing precision."""
    return f"{float(value)!r}D"


def day(value: date) -> str:
    """Format ``value`` as a DATE literal."""
    return f"DATE '{value.isoformat()}'"


def date_array_literal(dates: Iterable[date]) -> str:
    """Format ``dates`` as an ARRAY<DATE> literal, which may be empty."""
    return f"CAST(array({', '.join(map(day, dates))}) AS ARRAY<DATE>)"


def is_in_dates(column: str, dates: Collection[date]) -> str:
    """Build a predicate that checks whether ``column`` is in ``dates``."""
    return f"{column} IN ({', '.join(map(day, dates))})" if dates else "false"


def date_or_current_date(value: date | None) -> str:
    """Return a DATE literal, or ``current_date()`` for None (evaluated per query or micro-batch)."""
    return "current_date()" if value is None else day(value)
