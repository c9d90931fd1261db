"""Running totals, exact medians and version histories over groups too large for one task.

A window function sorts a whole group in one task. These operators first range-partition the rows
into partitions of similar size, so a large group spans many of them. Windows then run within each
partition, and over one summary row per partition to propagate results across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lastword.operators.joins import lookup_join, union_all
from lastword.session import materialize

PARTITION_ID = "_slice"


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount_col: str,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `amount_col`, and `group_total`."""
    partitioned_df = _with_range_partition_id(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(*group_cols, PARTITION_ID).agg(
        F.sum(amount_col).alias("subtotal")
    )
    offsets_df = subtotals.select(
        *group_cols,
        PARTITION_ID,
        F.sum("subtotal").over(preceding_window).alias("_amount"),
        F.sum("subtotal").over(group_window).alias("group_total"),
        lit(False).alias("_is_row"),
    )
    detail_df = partitioned_df.withColumns(
        {"_amount": col(amount_col), "_is_row": lit(True)}
    )
    running_window = (
        Window.partitionBy(*group_cols, PARTITION_ID)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_exprs = {
        "running_total": F.sum("_amount").over(running_window),
        "group_total": first("group_total").over(running_window),
    }
    totals_df = union_all([detail_df, offsets_df]).withColumns(total_exprs)
    return totals_df.filter("_is_row").select(*df.columns, *total_exprs)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute `observations`, `lowest`, `lower_median`, `upper_median` and `highest` per group.

    The two medians are the middle values, and are equal if the number of values is odd. Nulls are
    ignored. Spark's exact `percentile` would hold all distinct values of a group in memory.
    """
    frequencies = (
        df.filter(isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    cumulative_df = running_total(frequencies, group_cols, [value_col], "count")
    midpoint_offset = 2 * col("running_total") - col("group_total")
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("observations"),
        F.min(value_col).alias("lowest"),
        F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower_median"),
        F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_median"),
        F.max(value_col).alias("highest"),
    )


def version_history(
    df: DataFrame, key_cols: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per change in `tracked_cols`.

    `df` must have at most one row per key and time. `version_no` starts at 1. A version is valid
    from `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the latest version.
    """
    observations = df.select(
        *key_cols,
        col(time_col).alias("valid_from"),
        struct(*tracked_cols).alias("state"),
    )
    partition_cols = [*key_cols, PARTITION_ID]
    partition_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    version_starts = (
        _with_range_partition_id(observations, [*key_cols, "valid_from"])
        .withColumn("previous", lag("state").over(partition_window))
        .filter(~col("state").eqNullSafe(col("previous")))
        .withColumn("position", row_number().over(partition_window))
        .withColumn("next_start", lead("valid_from").over(partition_window))
    )
    joined_df = lookup_join(
        version_starts,
        _get_partition_boundaries(version_starts, key_cols),
        partition_cols,
        "inner",
        match_nulls=True,
    )
    return joined_df.filter((col("position") > 1) | ~col("continues")).select(
        *key_cols,
        (col("offset") + col("position")).cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        coalesce("next_start", "start_in_later_slice").alias("valid_to"),
    )


def _get_partition_boundaries(
    version_starts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each partition's version offset and the next version start after it, per key.

    `continues` is true if the partition's first row only continues the preceding version.
    """
    running_window = Window.partitionBy(*key_cols).orderBy(PARTITION_ID)
    following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(desc(PARTITION_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = version_starts.groupBy(*key_cols, PARTITION_ID).agg(
        count("*").alias("starts"),
        min_by("state", "position").alias("first_state"),
        max_by("state", "position").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("next_start").alias("second_start"),
    )
    summaries = summaries.withColumn(
        "continues",
        col("first_state").eqNullSafe(lag("last_state").over(running_window)),
    )
    new_version_count = col("starts") - col("continues").cast("int")
    first_new_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return summaries.select(
        *key_cols,
        PARTITION_ID,
        "continues",
        (F.sum(new_version_count).over(running_window) - col("starts")).alias("offset"),
        F.min(first_new_start).over(following_window).alias("start_in_later_slice"),
    )


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a range partition ID. Range bounds are sampled, so the result must be materialized."""
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(
        partitioned_df.withColumn(PARTITION_ID, spark_partition_id()), "slices"
    )
