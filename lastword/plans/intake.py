"""Bookmark-based incremental ingestion that quarantines invalid deliveries instead of failing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    substring_index,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lastword.feeds import FEEDS, Feed
from lastword.operators.joins import lookup_join, union_all
from lastword.operators.merge import ORIGINS
from lastword.plans.incremental import Refresh
from lastword.session import create_empty_df, run_in_parallel, materialize
from lastword.sinks.feed_state import Merge, stage_snapshot
from lastword.sinks.output import Output
from lastword.sinks.publish import Release
from lastword.sources.landing import landed_paths
from lastword.sources.vetting import validate_files
from lastword.tenants import tenant_feeds

ACCEPTED = "accepted"
LEDGER = "intake_ledger"
LEDGER_COLUMNS = "feed string, delivery string, outcome string, row_count bigint, rows_published bigint"


class ValidatedDeliveries:
    """Validation results for a set of a feed's files, grouped by delivery.

    A delivery is a top-level file or subdirectory in the feed's landing directory.
    """

    def __init__(
        self, spark: SparkSession, landing: str, feed: Feed, file_names: Sequence[str]
    ) -> None:
        self._feed = feed
        relative_path = substring_index("file", f"/{feed.table}/", -1)
        validated_df = validate_files(
            spark, landed_paths(spark, landing, feed, file_names), feed
        )
        validated_df = validated_df.withColumn(
            "delivery", substring_index(relative_path, "/", 1)
        )
        outcomes = validated_df.groupBy("delivery").agg(
            coalesce(F.min("fault"), lit(ACCEPTED)).alias("outcome"),
            count_if("is_record").alias("row_count"),
        )
        self._verdicts = materialize(outcomes, "verdicts")
        self._records = lookup_join(
            validated_df.filter("is_record"), self._verdicts, ["delivery"], "inner"
        )

    def accepted(self, *extra_cols: str) -> DataFrame:
        accepted_df = self._records.filter(col("outcome") == ACCEPTED)
        return accepted_df.select(*self._feed.schema.names, *extra_cols)

    def quarantined(self) -> DataFrame:
        """Return each record of the rejected deliveries as JSON, with its validation error if any."""
        record = coalesce("record", to_json(struct(*self._feed.schema.names)))
        rejected_df = self._records.filter(col("outcome") != ACCEPTED)
        return rejected_df.select(
            "delivery", "outcome", "file", "fault", record.alias("record")
        )

    def ledger(self, merge: Merge) -> DataFrame:
        """Return one ledger row per delivery. `merge` must track lineage by `delivery`."""
        lineage_df = merge.table.read(merge.touched).select(
            explode(ORIGINS).alias("delivery")
        )
        return self._verdicts.join(
            lineage_df.groupBy("delivery").count(), "delivery", "left"
        ).select(
            lit(self._feed.name).alias("feed"),
            *self._verdicts.columns,
            zeroifnull("count").alias("rows_published"),
        )


def take_in_deliveries(
    spark: SparkSession,
    landing: str,
    output: Output,
    feeds: Sequence[Feed] = FEEDS,
    config: str | None = None,
) -> DataFrame:
    """Validate new files, merge valid deliveries into the snapshots, and update the ledger.

    Feeds may be Parquet, CSV or JSON Lines, as set in the tenant's `config` file. If any file in a
    delivery has a missing column or a type mismatch, the whole delivery goes to the table
    `quarantine_<feed>` and must be resent under a new name. Landed files are never modified.

    Returns this run's rows from the `intake_ledger` table: each new delivery with its outcome, its
    record count, and the number of snapshot rows that now come from it. Bookmarks and stored state
    are shared with `refresh_snapshots`, so either job can run after the other.
    """
    feeds = tenant_feeds(spark, config, feeds)
    run = Refresh(spark, landing, output, feeds)
    empty_ledger_df = create_empty_df(spark, StructType.fromDDL(LEDGER_COLUMNS))

    with Release(spark) as release:

        def ingest_feed(feed: Feed) -> DataFrame:
            def read_accepted(file_names: Sequence[str]) -> DataFrame:
                return ValidatedDeliveries(spark, landing, feed, file_names).accepted()

            if not run.has_work(feed) and release.has_published(output.snapshot(feed)):
                return empty_ledger_df
            new_deliveries = ValidatedDeliveries(
                spark, landing, feed, run.bookmarks.new_files(feed)
            )
            merge = run.merge(
                feed,
                new_deliveries.accepted("delivery"),
                read_accepted,
                release,
                origin="delivery",
            )
            stage_snapshot(release, merge, feed, output.snapshot(feed), by_month=False)
            run.stage_record(
                release, new_deliveries.quarantined(), f"quarantine_{feed.name}"
            )
            return new_deliveries.ledger(merge)

        run.stage_record(
            release, union_all(run_in_parallel(spark, ingest_feed, feeds)), LEDGER
        )
        release.publish()

    run.commit()
    return intake_ledger(spark, output).filter(col("run") == run.number)


def intake_ledger(spark: SparkSession, output: Output) -> DataFrame:
    """Return every delivery processed by `take_in_deliveries`, with its run number and outcome."""
    ledger_df = spark.read.schema(f"{LEDGER_COLUMNS}, run int").parquet(
        output.table(LEDGER)
    )
    return ledger_df.select("run", *ledger_df.columns[:-1])
