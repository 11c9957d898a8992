"""Render identifiers and literals as Spark SQL, and apply SQL expressions to a DataFrame."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    """Build a possibly empty array of string literals."""
    return f"CAST({array(map(text, values))} AS array<string>)"


def struct(**fields: str) -> str:
    """Build a struct from named SQL expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` exactly matches one of the strings in ``choices``."""
    return f"{value} IN ({', '.join(map(text, choices))})"


def lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key`` in ``mapping``; null if not found."""
    branches = " ".join(
        f"WHEN {text(old)} THEN {text(new)}" for old, new in mapping.items()
    )
    return f"CASE {key} {branches} END"


def force_codegen_split(value: str) -> str:
    """Reference ``value`` twice so that Spark codegen extracts it into a separate method.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit a few long expressions can reach.
    """
    return f"greatest({value}, {value})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def prevent_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Stop predicate pushdown from inlining an expensive column into each downstream filter.

    The optimizer cannot push down filters on a generator's output. The column moves to the end.
    """
    column = quoted(name)
    return df.selectExpr(
        f"* EXCEPT ({column})", f"explode_outer(array({column})) AS {column}"
    )
