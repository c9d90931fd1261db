"""The latest stock position for each store and product.

State is bounded at one position per store and product regardless of how long the stream runs, so
it is kept in Spark's state store and the cost of a batch is proportional to its row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lastword import files
from lastword.feeds import INVENTORY, LOAD_DATE
from lastword.functions.days import date_from_id
from lastword.functions.values import all_not_null
from lastword.reports.facts import STORE_PRODUCT_KEY
from lastword.session import create_empty_df
from lastword.sinks.output import Output
from lastword.sinks.publish import publish_partitions
from lastword.streaming.runner import (
    validate_batch_columns,
    checkpoint_path,
    columns_of,
    start,
    stream_feed,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STOCK_CHANGES = "stock_changes"
POSITION_COLUMNS = [*STORE_PRODUCT_KEY, "date_id", "stock_quantity", LOAD_DATE]

# The latest inventory date takes precedence, even over a later-loaded correction to an earlier day.
ORDERING_COLUMNS = ["date_id", LOAD_DATE, "stock_quantity"]


def stream_position_changes(inventory_df: DataFrame) -> DataFrame:
    """Return an update-mode stream of the stock positions changed by each inventory batch."""
    valid_df = inventory_df.filter(
        all_not_null(*STORE_PRODUCT_KEY) & date_from_id("date_id").isNotNull()
    )
    # Update mode emits every key present in a batch. Tagging the latest record with the timestamp
    # of the batch it first appeared in separates real changes from duplicates and stale late data.
    negated_batch_ts = -unix_micros(current_timestamp())
    positions_df = (
        valid_df.withColumn("seniority", negated_batch_ts)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.max(struct(*ORDERING_COLUMNS, "seniority")).alias("best"))
        .select(*STORE_PRODUCT_KEY, "best.*")
    )
    return positions_df.filter(col("seniority") == negated_batch_ts).select(
        *POSITION_COLUMNS
    )


def follow_stock_on_hand(
    spark: SparkSession,
    landing: str,
    output: Output,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the positions changed by each inventory batch to the `stock_changes` table.

    `state_partitions` sets the number of state store partitions and cannot be changed after the
    first run. It defaults to the session's shuffle partition count.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validate_batch_columns(
            spark, output.state(STOCK_CHANGES), batch_id, [columns_of(INVENTORY)]
        )
        output_df = batch_df.withColumn("batch_id", lit(batch_id))
        publish_partitions(
            output_df, output.table(STOCK_CHANGES), "batch_id", [batch_id]
        )

    changes_df = stream_position_changes(stream_feed(spark, landing, INVENTORY))
    writer = changes_df.writeStream.outputMode("update").foreachBatch(write_batch)
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions)
    try:
        return start(writer, output.state(STOCK_CHANGES), every)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def stored_stock_on_hand(spark: SparkSession, output: Output) -> DataFrame:
    """Read all stock positions as of the last batch of `follow_stock_on_hand`.

    Positions come from the state store, which unlike the changes table doesn't grow over time.
    """
    checkpoint = checkpoint_path(output.state(STOCK_CHANGES))
    if not files.list_names(spark, f"{checkpoint}/commits"):
        return create_empty_df(spark, INVENTORY.schema).select(*POSITION_COLUMNS)
    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.select("key.*", "value.max.*").select(*POSITION_COLUMNS)
