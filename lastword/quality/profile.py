"""Profile the raw feeds before they are deduplicated into snapshots."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from lastword.feeds import FEEDS, LOAD_DATE, TEXT, Feed
from lastword.functions.names import quoted
from lastword.functions.values import all_not_null, sum_or_zero
from lastword.operators.joins import union_all
from lastword.operators.skew import may_be_hot
from lastword.quality.conflicts import latest_load_is_tied
from lastword.session import run_in_parallel
from lastword.sources.tables import read_feeds


def feed_key_audit(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count the duplicates, versions, null keys, null load dates and tied keys in each feed.

    A key is tied if distinct rows share its latest `load_date`, so the snapshot needs a tiebreak.
    """
    raw_dfs = read_feeds(spark, source, feeds)
    return union_all(
        run_in_parallel(spark, lambda feed: _audit_keys(raw_dfs[feed], feed), raw_dfs)
    )


def feed_column_profile(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count the nulls, distinct values and empty or untrimmed strings in every raw feed column.

    `untidy_count` is the number of strings that are empty or have a leading or trailing space.
    """
    raw_dfs = read_feeds(spark, source, feeds)
    return union_all(_profile_columns(df, feed) for feed, df in raw_dfs.items())


def column_counts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Count the rows, nulls and exact distinct values in every column of several DataFrames.

    `table` is an index into `dfs`, and `position` is 1-based. Columns of the same type are
    aggregated together by numeric ID, which avoids casting values to strings or carrying a column
    name on every unpivoted row.
    """
    labels, unpivoted_by_type = [], defaultdict(list)
    for index, df in enumerate(dfs):
        stack_args_by_type = defaultdict(list)
        for position, field in enumerate(df.schema, 1):
            stack_args_by_type[field.dataType].append(
                f"{len(labels)}, {quoted(field.name)}"
            )
            labels.append(
                {"table": index, "column_name": field.name, "position": position}
            )
        for dtype, entries in stack_args_by_type.items():
            stack_expr = (
                f"stack({len(entries)}, {', '.join(entries)}) AS (number, value)"
            )
            unpivoted_by_type[dtype].append(df.selectExpr(stack_expr))
    value_count_dfs = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .selectExpr("number", "count", "value IS NULL AS is_null")
        for unpivoted_dfs in unpivoted_by_type.values()
    )
    column_ids_df = dfs[0].sparkSession.range(len(labels), numPartitions=1)
    placeholders_df = column_ids_df.selectExpr(
        "int(id) AS number", "0 AS count", "true AS is_null"
    )
    by_column = union_all([*value_count_dfs, placeholders_df]).groupBy("number")
    return by_column.agg(
        *(
            lit([label[k] for label in labels])[col("number")].alias(k)
            for k in labels[0]
        ),
        F.sum("count").alias("row_count"),
        F.sum(when(col("is_null"), col("count"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
    ).drop("number")


def _compute_key_stats(df: DataFrame, feed: Feed) -> DataFrame:
    row_counts_df = df.groupBy(*df.columns).count()
    return row_counts_df.groupBy(*feed.key).agg(
        F.sum("count").alias("rows"),
        count("*").alias("variants"),
        F.sum(when(isnull(LOAD_DATE), col("count"))).alias("undated"),
        latest_load_is_tied(feed).alias("is_tied"),
    )


def _audit_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Summarize a feed's key statistics in a single row.

    Both groupings share one shuffle by key. Only hot keys need two shuffles, with partial
    aggregation before each.
    """
    is_hot = may_be_hot(df, feed.key)
    split_dfs = df.filter(~is_hot).repartition(*feed.key), df.filter(is_hot)
    key_stats_df = union_all(
        _compute_key_stats(split_df, feed) for split_df in split_dfs
    )
    return key_stats_df.agg(
        lit(feed.name).alias("feed"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(col("rows") - col("variants")).alias("repeated_rows"),
        count("*").alias("key_count"),
        sum_or_zero(when(~all_not_null(*feed.key), col("rows"))).alias("null_key_rows"),
        sum_or_zero("undated").alias("undated_rows"),
        coalesce(F.max("rows"), lit(0)).alias("max_versions"),
        count_if("is_tied").alias("tied_keys"),
    )


def _profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    unpivoted_df = _unpivot_cells(df, feed)
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    # Add a zero-count null per column so that an empty feed's columns still appear in the profile.
    placeholders_df = df.sparkSession.range(len(feed.schema), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    has_value = greatest(*(isnotnull(column) for column in unpivoted_df.columns[1:]))
    string_col = col("slot_0")
    is_empty_or_padded = (
        (string_col == "") | string_col.startswith(" ") | string_col.endswith(" ")
    )
    is_string = lit([field.dataType == TEXT for field in feed.schema])[col("position")]
    by_column = union_all([value_counts_df, placeholders_df]).groupBy("position")
    profile_df = by_column.agg(
        lit(feed.name).alias("feed"),
        lit(feed.schema.names)[col("position")].alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(when(~has_value, col("count"))).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        when(is_string, sum_or_zero(when(is_empty_or_padded, col("count")))).alias(
            "untidy_count"
        ),
    )
    return profile_df.drop("position")


def _unpivot_cells(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per cell, with its column position and one value column per data type.

    The string column comes first. Preserving types avoids casting every number and timestamp to a
    string just to count it.
    """
    dtypes = list(dict.fromkeys([TEXT, *(field.dataType for field in feed.schema)]))
    entries = [
        ", ".join(
            [
                str(position),
                *(field.name if field.dataType == t else "NULL" for t in dtypes),
            ]
        )
        for position, field in enumerate(feed.schema)
    ]
    value_cols = ", ".join(f"slot_{i}" for i in range(len(dtypes)))
    return df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (position, {value_cols})"
    )
