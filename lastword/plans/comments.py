"""Comment metrics, and the daily workflow that stages a comments file and stores the metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from lastword.functions.values import distinct_sketch, finite_or_null
from lastword.session import run_in_parallel
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.comments import COMMENTS_SCHEMA, read_comments, read_comments_file


def count_authors(comments: DataFrame) -> DataFrame:
    return comments.agg(count_distinct("author").alias("unique_authors"))


def mean_upvotes(comments: DataFrame) -> DataFrame:
    return comments.agg(avg(finite_or_null("upvotes")).alias("average_upvotes"))


def unique_authors(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact number of distinct comment authors."""
    return count_authors(read_comments(spark, source))


def average_upvotes(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean upvotes of all comments, ignoring null, NaN and infinite values."""
    return mean_upvotes(read_comments(spark, source))


def approx_unique_authors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct authors, shuffling one small HyperLogLog sketch per task."""
    sketch = distinct_sketch(when(isnotnull("author"), xxhash64("author")))
    return read_comments(spark, source).agg(
        count("author").alias("authored_rows"),
        hll_sketch_estimate(sketch).alias("unique_authors"),
    )


def stage_comments(spark: SparkSession, source: str, output: Output) -> DataFrame:
    """Stage the source comments in the tenant's `comments` table for the two metric jobs."""
    return publish_table(
        read_comments(spark, source).to(COMMENTS_SCHEMA), output.table("comments")
    )


def store_unique_authors(
    spark: SparkSession,
    comments_file: str,
    output: Output,
    author_field: str = "author",
) -> DataFrame:
    """Count the distinct authors in a comments file and overwrite the stored result."""
    result = count_authors(
        read_comments_file(spark, comments_file, {"author": author_field})
    )
    return publish_table(result, output.table("unique_authors"))


def store_average_upvotes(
    spark: SparkSession,
    comments_file: str,
    output: Output,
    upvotes_field: str = "upvotes",
) -> DataFrame:
    """Average the upvotes in a comments file and overwrite the stored result."""
    result = mean_upvotes(
        read_comments_file(spark, comments_file, {"upvotes": upvotes_field})
    )
    return publish_table(result, output.table("average_upvotes"))


def comments_daily_run(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Stage the comments, then count authors and average upvotes in parallel.

    The three tasks are also standalone jobs, so a scheduler can run and retry each one.
    """
    output = resolve_output(spark, output)
    stage_comments(spark, source, output)
    authors_df, upvotes_df = run_in_parallel(
        spark,
        lambda task: task(spark, output.table("comments"), output),
        [store_unique_authors, store_average_upvotes],
    )
    return authors_df.withColumn("average_upvotes", upvotes_df.scalar())
