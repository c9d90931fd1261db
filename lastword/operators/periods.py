"""Resolve overlapping periods to the one that is effective on each day.

Joining every day or boundary to the periods that cover it is quadratic in the group size. Instead,
periods are assigned to the levels of an interval tree. With dates encoded as integers, a period's
level is the highest bit in which its start and exclusive end differ. It therefore spans the
midpoint of one aligned block of days, as do all periods of that level and block. Those periods can
only start before the midpoint and only end from it onwards, so the highest priority in a level is
a running maximum. The effective period for a day is the maximum across all levels. Each period
produces two rows, regardless of length or overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lag,
    last,
    length,
    struct,
    unix_date,
    when,
)

DAYS_FROM_YEAR_ONE_TO_EPOCH = 719_162
BITS_PER_DAY_NUMBER = 22


def resolve_overlapping_periods(
    periods: DataFrame,
    group_cols: Sequence[str],
    start_date: Column,
    end_date: Column,
    priority: Column,
) -> DataFrame:
    """Return each `day` a group's highest active `priority` changes, and its new value as `winner`.

    `priority` is a struct of the columns that rank the periods, followed by their payload values.
    `winner` becomes null when no period is active. Both dates are inclusive. Periods that have a
    null start or end date, or end before they start, are ignored. Dates must be in years 1 to 9999.
    """
    # With one row per level and day, a group's size is bounded by the date range.
    events = _period_boundary_events(
        periods, group_cols, start_date, end_date, priority
    ).repartition(*group_cols)

    half_block = expr("shiftright(day, level)")
    is_start_event = half_block % 2 == 0
    midpoint_window = Window.partitionBy(*group_cols, "level", half_block).orderBy(
        when(is_start_event, col("day")).otherwise(-col("day"))
    )
    max_started = F.max("claim").over(
        midpoint_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    max_remaining = F.max("claim").over(
        midpoint_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    level_max = struct(
        when(is_start_event, max_started).otherwise(max_remaining).alias("claim")
    )

    day_window = Window.partitionBy(*group_cols).orderBy("day")
    level_maxima = [
        last(when(col("level") == level, col("leader")), True).over(day_window)["claim"]
        for level in range(BITS_PER_DAY_NUMBER)
    ]
    return (
        events.withColumn("leader", level_max)
        .withColumn("winner", greatest(*level_maxima))
        .withColumn("previous", lag("winner").over(day_window))
        .filter(~col("winner").eqNullSafe(col("previous")))
        .select(
            *group_cols,
            date_from_unix_date(col("day") - DAYS_FROM_YEAR_ONE_TO_EPOCH).alias("day"),
            "winner",
        )
    )


def _period_boundary_events(
    periods: DataFrame,
    group_cols: Sequence[str],
    start_date: Column,
    end_date: Column,
    priority: Column,
) -> DataFrame:
    """Return the highest priority among period start and end events per group, level and day."""
    intervals = periods.select(
        *group_cols,
        (unix_date(start_date) + DAYS_FROM_YEAR_ONE_TO_EPOCH).alias("opens"),
        (unix_date(end_date) + DAYS_FROM_YEAR_ONE_TO_EPOCH + 1).alias("closes"),
        priority.alias("claim"),
    )
    start, end = col("opens"), col("closes")
    events = intervals.select(
        *group_cols,
        (length(F.bin(start.bitwiseXOR(end))) - 1).alias("level"),
        explode(when(start < end, array(start, end))).alias("day"),
        "claim",
    )
    return events.groupBy(*group_cols, "level", "day").agg(
        F.max("claim").alias("claim")
    )
