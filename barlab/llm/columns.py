"""Helpers for building SQL expressions and adding their results as columns."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

TEXT_OR_EMPTY = "coalesce(text, '')"


def string(value: str) -> str:
    """Escape and quote ``value``, such as a regular expression, as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def numeric_array_literal(values: Iterable[float], element_type: str) -> str:
    """Build a non-empty numeric array from a string, which Spark parses quickly and constant-folds."""
    return f"CAST(split('{' '.join(map(repr, values))}', ' ') AS ARRAY<{element_type}>)"


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each binding may reference earlier ones.

    Spark re-evaluates a lambda's subexpressions for every element, whereas a binding is evaluated once.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def indices(count: str) -> str:
    """Build the array of indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def named_struct(**fields: str) -> str:
    """Build a struct with one field per named SQL expression."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_isolated_struct_fields(
    df: DataFrame, struct_expr: str, *input_cols: str
) -> DataFrame:
    """Like ``with_struct_fields``, but evaluate ``struct_expr`` against only the ``input_cols`` in ``df``.

    Other columns are temporarily packed into a struct so they cannot shadow lambda variables.
    """
    row_col = temp_column_name()
    result_col = temp_column_name()
    isolated_df = df.select(
        F.struct("*").alias(row_col),
        *(name for name in input_cols if name in df.columns),
    )
    result_df = isolated_df.select(
        f"{row_col}.*", F.expr(struct_expr).alias(result_col)
    )
    return with_struct_fields(result_df, col(result_col)).drop(result_col)
