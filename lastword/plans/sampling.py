"""Sample a feed by key for trial runs, so its snapshot is a subset of the full snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned

from lastword.feeds import SALES
from lastword.functions.values import fingerprint
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_feed


def sample_groups(
    df: DataFrame, group_by: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample a fraction of the groups by hash, keeping all their rows, without a shuffle.

    Selection depends only on the group key and the seed, so it is stable across deliveries, and
    the sample for a larger fraction is a superset of the sample for a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    normalized_hash = shiftrightunsigned(fingerprint(*group_by, seed=seed), 11) / 2**53
    return df.filter(normalized_hash < fraction)


def sales_key_sample(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all raw sales rows for a deterministic sample of (product, store) pairs."""
    sales_df = read_feed(spark, source, SALES)
    sample_df = sample_groups(
        sales_df, ["product_code", "location_code"], fraction, seed
    )
    return publish_table(sample_df, resolve_output(spark, output).table("sales_sample"))
