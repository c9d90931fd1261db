"""Daily metrics for incoming data, with exact distinct counts.

Distinct counts are not additive across batches, and Structured Streaming has no exact distinct
count. Each job therefore stores partial aggregates per day and distinct value. Each batch is merged
into the affected partitions, whose daily metrics are then recomputed from the partial aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from lastword.feeds import INVENTORY, PRICE, SALES
from lastword.functions.days import day_id, load_day, month_id
from lastword.functions.values import finite_or_null, all_not_null, safe_divide
from lastword.operators.joins import union_all
from lastword.sinks.output import Output
from lastword.sinks.state import JobState, TableVersion
from lastword.sources.comments import COMMENTS_SCHEMA
from lastword.streaming.runner import (
    Columns,
    columns_of,
    start_incremental_stream,
    stream_feed,
    stream_files,
)

STORE_FEEDS = (SALES, INVENTORY, PRICE)
PERIOD_COLUMN = "period"


@dataclass(frozen=True)
class DailyAggregation:
    """An aggregation that computes `sums` and counts distinct non-null `member` values per `group`.

    The dictionaries map column names to SQL types, and `group` must include `day`. `period` derives
    the integer partition key from the day column.
    """

    name: str
    day: str
    period: Callable[[str], Column]
    group: dict[str, str]
    member: dict[str, str]
    sums: dict[str, str]

    def follow(
        self,
        df: DataFrame,
        source_columns: Sequence[Columns],
        output: Output,
        every: str | None,
    ) -> StreamingQuery:
        """Start aggregating a stream with the configured columns, skipping rows with a null day."""
        state = JobState(df.sparkSession, output.state(self.name))
        sum_exprs = [F.sum(name).alias(name) for name in self.sums]

        def process_batch(batch_df: DataFrame) -> list[TableVersion]:
            partials = self._table(state, "tallies", self.member)
            partitions = partials.rows_per_partition(batch_df)
            combined_df = union_all([partials.read(partitions), batch_df])
            merged_df = combined_df.groupBy(
                PERIOD_COLUMN, *self.group, *self.member
            ).agg(*sum_exprs)
            partials = partials.rewrite(
                partials.gathered(merged_df, partitions), partitions
            )
            distinct_count = count(*self.member).alias("members")
            metrics_df = (
                partials.read(partitions)
                .groupBy(PERIOD_COLUMN, *self.group)
                .agg(distinct_count, *sum_exprs)
            )
            target = self._figures(state)
            return [
                partials,
                target.rewrite(target.gathered(metrics_df, partitions), partitions),
            ]

        valid_df = df.filter(all_not_null(self.day)).withColumn(
            PERIOD_COLUMN, self.period(self.day)
        )
        return start_incremental_stream(
            valid_df, source_columns, state, process_batch, every
        )

    def stored(self, spark: SparkSession, output: Output) -> DataFrame:
        """Read each group's sums and distinct count (`members`) as of the last batch."""
        return self._figures(JobState(spark, output.state(self.name))).read()

    def _figures(self, state: JobState) -> TableVersion:
        return self._table(state, "figures", {"members": "bigint"})

    def _table(
        self, state: JobState, name: str, extra_columns: dict[str, str]
    ) -> TableVersion:
        columns = self.group | extra_columns | self.sums | {PERIOD_COLUMN: "int"}
        return state.table(
            name, ", ".join(map(" ".join, columns.items())), PERIOD_COLUMN
        )


LOAD_VOLUMES = DailyAggregation(
    name="load_volumes",
    day="load_day",
    period=month_id,
    group={"feed": "string", "load_day": "date"},
    member={"location_code": "bigint"},
    sums={"row_count": "bigint", "missing_code_rows": "bigint"},
)

COMMENT_STATS = DailyAggregation(
    name="comment_stats",
    day="comment_day",
    period=day_id,
    group={"comment_day": "date"},
    member={"author": "string"},
    sums={"comment_count": "bigint", "rated_comments": "bigint", "upvotes": "double"},
)


def follow_load_volumes(
    spark: SparkSession, landing: str, output: Output, every: str | None = None
) -> StreamingQuery:
    """Track row, missing-code and store counts per load day for sales, inventory and prices."""
    combined_df = union_all(
        stream_feed(spark, landing, feed).select(
            lit(feed.name).alias("feed"),
            load_day().alias("load_day"),
            "location_code",
            lit(1).alias("row_count"),
            (~all_not_null("product_code", "location_code"))
            .cast("int")
            .alias("missing_code_rows"),
        )
        for feed in STORE_FEEDS
    )
    return LOAD_VOLUMES.follow(
        combined_df, list(map(columns_of, STORE_FEEDS)), output, every
    )


def stored_load_volumes(spark: SparkSession, output: Output) -> DataFrame:
    """Read the metrics written by `follow_load_volumes` as of its last batch."""
    return LOAD_VOLUMES.stored(spark, output).select(
        "feed",
        "load_day",
        "row_count",
        "missing_code_rows",
        col("members").alias("stores"),
    )


def follow_comment_stats(
    spark: SparkSession, landing: str, output: Output, every: str | None = None
) -> StreamingQuery:
    """Track daily unique authors and mean upvotes from the files in `<landing>/comments`."""
    comments_df = stream_files(spark, f"{landing}/comments", COMMENTS_SCHEMA).select(
        col("written_at").cast("date").alias("comment_day"),
        "author",
        lit(1).alias("comment_count"),
        finite_or_null("upvotes").isNotNull().cast("int").alias("rated_comments"),
        finite_or_null("upvotes").alias("upvotes"),
    )
    columns = [[name] for name in COMMENTS_SCHEMA.names]
    return COMMENT_STATS.follow(comments_df, [columns], output, every)


def stored_comment_stats(spark: SparkSession, output: Output) -> DataFrame:
    """Read the metrics written by `follow_comment_stats` as of its last batch."""
    return COMMENT_STATS.stored(spark, output).select(
        "comment_day",
        "comment_count",
        col("members").alias("unique_authors"),
        safe_divide(col("upvotes"), col("rated_comments")).alias("average_upvotes"),
    )
