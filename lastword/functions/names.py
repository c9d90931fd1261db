"""Helpers for quoting column names in SQL expressions.

The operators shared by all feeds build their column lists as SQL strings. Using `Column` objects
would cost several JVM calls per column, which adds up to seconds over a run.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, including names that contain dots or spaces."""
    return df.selectExpr(*map(quoted, names))
