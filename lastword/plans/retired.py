"""Registry of retired products, whose rows are excluded from published snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lastword.feeds import INT, Feed
from lastword.operators.joins import lookup_join
from lastword.sinks.output import Output
from lastword.sinks.state import JobState, TableVersion

PRODUCT_COLUMNS = ("product_code", "product_id")

# Broadcast the codes table if its stored size is within this limit (about a million codes).
BROADCAST_BYTES = 4 * 1024**2


class RetiredProducts:
    """A tenant's retired product `codes` and their archived rows."""

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self.state = JobState(spark, output.state("retirements"))
        self.codes = self.state.table("codes", "product_code bigint, part int", "part")

    def archive(self, feed: Feed) -> TableVersion:
        return self.state.table(
            f"archived_{feed.name}", feed.schema.add("part", INT), "part"
        )

    def concern(self, feed: Feed) -> bool:
        return bool(self.codes.versions) and product_column(feed) is not None

    def are_broadcast(self) -> bool:
        """Return whether the codes table is small enough for a broadcast join."""
        return (
            sum(map(self.codes.size_in_bytes, self.codes.partitions()))
            <= BROADCAST_BYTES
        )

    def rows_in(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Return the feed's rows that belong to retired products."""
        return self._matched(df, feed, "left_semi")

    def taken_from(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Filter out retired products, keeping rows whose product is null or unknown."""
        return self._matched(df, feed, "left_anti") if self.concern(feed) else df

    def _matched(self, df: DataFrame, feed: Feed, how: str) -> DataFrame:
        join_key = product_column(feed)
        codes = self.codes.read().select("product_code").toDF(join_key)
        return lookup_join(
            df, broadcast(codes) if self.are_broadcast() else codes, [join_key], how
        )


def product_column(feed: Feed) -> str | None:
    return next((column for column in PRODUCT_COLUMNS if column in feed.types), None)
