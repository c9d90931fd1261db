"""Join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    isnull,
    last,
    posexplode,
    struct,
    when,
)

from lastword.functions.values import all_not_null, sum_or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    No broadcast hint is applied. Spark broadcasts the lookup table if its size is within
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise it shuffles both sides, and adaptive query
    execution (AQE) splits skewed partitions across tasks.

    AQE does not split a skewed partition when the join shares a shuffle with an adjacent operator,
    such as the window that deduplicates a master table. Joining on a struct of the key columns
    gives the join its own shuffles, which are always eligible for splitting.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*on))
    join_key = struct(*on)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*on)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def join_as_of(
    df: DataFrame,
    changes_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the key's latest change on or before each row's date, or null if none.

    `changes_df` has the columns `on`, `date_col` and `value_col`, with at most one row per key and
    date. A change with a null value ends the previous one. Nulls in `on` or `date_col` never match.

    The inputs are unioned and sorted to avoid a range join. Each key is sorted in a single task, so
    `df` should already be aggregated to a few rows per key and date.
    """
    changes_df = changes_df.filter(all_not_null(*on, date_col)).select(
        *on, date_col, struct(value_col).alias("_step")
    )
    running_window = (
        Window.partitionBy(*on)
        .orderBy(date_col, isnull("_step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_value = last("_step", ignorenulls=True).over(running_window)[value_col]
    filled_df = union_all([df, changes_df]).withColumn(value_col, effective_value)
    return filled_df.filter(isnull("_step")).drop("_step")


def sums_over_periods(
    df: DataFrame,
    amounts_df: DataFrame,
    on: Sequence[str],
    periods: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """For each distinct row, add a column per period summing its key's amounts in that date range.

    `amounts_df` has the columns `on`, `day` and `amount`. Period bounds are inclusive. A period
    without amounts sums to 0, and nulls in `on` or `day` never match.

    Each sum is the difference of two running totals, looked up by date. This avoids a range join
    and limits each window partition to one row per day.
    """
    boundaries = [
        day for start, end in periods.values() for day in (date_sub(start, 1), end)
    ]
    probes = df.select("*", posexplode(array(*boundaries)).alias("_edge", "day"))
    daily_key = [*on, "day"]
    valid_amounts_df = amounts_df.filter(all_not_null(*daily_key)).select(
        *daily_key, "amount"
    )
    running_totals = (
        union_all([valid_amounts_df, probes.select(*daily_key, "_edge")])
        .groupBy(*daily_key)
        .agg(sum_or_zero("amount").alias("amount"), count("_edge").alias("probes"))
        .withColumn(
            "_so_far", F.sum("amount").over(Window.partitionBy(*on).orderBy("day"))
        )
        .filter(col("probes") > 0)
        .select(*daily_key, "_so_far")
    )

    def get_total_at(boundary_index: int) -> Column:
        return F.max(when(col("_edge") == boundary_index, col("_so_far")))

    period_sums = [
        (get_total_at(2 * i + 1) - get_total_at(2 * i)).alias(name)
        for i, name in enumerate(periods)
    ]
    joined_df = lookup_join(
        probes, running_totals, daily_key, "inner", match_nulls=True
    )
    return joined_df.groupBy(*df.columns).agg(*period_sums)
