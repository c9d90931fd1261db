"""Column expressions for null handling, ratios, monetary amounts and hashing."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    isnull,
    lit,
    when,
    xxhash64,
)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Test membership like `isin`, but never return null; `None` in `values` matches nulls."""
    non_null_values = [value for value in values if value is not None]
    return when(column.isNull(), None in values).otherwise(column.isin(non_null_values))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient, or null if the divisor is not positive."""
    return when(divisor > 0, dividend.cast("double") / divisor.cast("double"))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts as decimal(24,2), so repeated aggregation does not widen the type."""
    return F.sum(column).cast("decimal(24,2)")


def fingerprint(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, distinguishes (1, null) and (null, 1)."""
    exprs = [expr for column in columns for expr in (isnull(column), col(column))]
    return xxhash64(lit(seed), *exprs)


def distinct_sketch(hashes: Column) -> Column:
    """Aggregate into a HyperLogLog sketch of at most 16 KB, with a standard error of 0.8%."""
    return hll_sketch_agg(hashes, 14)
