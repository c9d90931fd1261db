"""Detect anomalies that indicate a bad load or a problem in the source system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collate,
    count,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    lower,
    replace,
    sequence,
    trim,
    upper,
    weekday,
    when,
    zeroifnull,
)

from lastword.feeds import FEEDS, LOAD_DATE, TEXT, Feed
from lastword.functions.days import load_day
from lastword.functions.names import quote_columns, quoted
from lastword.functions.values import all_not_null
from lastword.operators.joins import union_all
from lastword.session import materialize
from lastword.sources.tables import read_feeds


def load_volume_anomalies(
    spark: SparkSession,
    source: str,
    feeds: Sequence[Feed] = FEEDS,
    weeks: int = 4,
    min_rows: int = 10,
    factor: int = 2,
) -> DataFrame:
    """Find the days on which a regular feed's load is missing or unusually small or large.

    A feed is regular on a weekday once it has loaded at least `min_rows` rows on that weekday for
    `weeks` consecutive weeks. Each later occurrence is compared with a baseline of the last `weeks`
    occurrences that reached `min_rows`, however old, and is flagged if its row count is outside the
    baseline range by more than a factor of `factor`. The check runs through the last day on which
    any feed reached `min_rows`, so stalled feeds are detected and outlier dates are ignored.
    """
    load_days_df = union_all(
        df.select(lit(feed.name).alias("feed"), load_day().alias("load_day"))
        for feed, df in read_feeds(spark, source, feeds).items()
    ).filter(all_not_null("load_day"))
    counts_df = materialize(
        load_days_df.groupBy("feed", "load_day").count(), "daily-loads"
    )
    eligible_df = counts_df.filter(col("count") >= min_rows).withColumnRenamed(
        "load_day", "day"
    )
    weekday_window = Window.partitionBy("feed", weekday("day")).orderBy("day")
    trailing_window = weekday_window.rowsBetween(1 - weeks, 0)
    has_streak = datediff("day", lag("day", weeks - 1).over(weekday_window)) == 7 * (
        weeks - 1
    )
    baseline_df = eligible_df.select(
        "feed",
        "day",
        has_streak.alias("streak"),
        lead("day").over(weekday_window).alias("next_day"),
        F.min("count").over(trailing_window).alias("usual_min"),
        F.max("count").over(trailing_window).alias("usual_max"),
    ).withColumn("until", coalesce("next_day", eligible_df.agg(F.max("day")).scalar()))
    expected_df = (
        baseline_df.withColumn("is_regular", bool_or("streak").over(weekday_window))
        .filter("is_regular")
        .withColumn(
            "load_day", explode(sequence("day", "until", expr("INTERVAL 7 DAYS")))
        )
        .filter(col("load_day") > col("day"))
    )
    joined_df = expected_df.join(counts_df, ["feed", "load_day"], "left").select(
        "feed",
        "load_day",
        zeroifnull("count").alias("row_count"),
        "usual_min",
        "usual_max",
    )
    anomaly_type = (
        when(col("row_count") == 0, "missing")
        .when(col("row_count") * factor < col("usual_min"), "low")
        .when(col("row_count") > col("usual_max") * factor, "high")
    )
    return joined_df.withColumn("finding", anomaly_type).filter(all_not_null("finding"))


def key_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """List non-canonical spellings of string business keys, which each produce a snapshot row.

    Spellings are equivalent if they differ only in leading or trailing spaces, Unicode composition,
    invisible control characters or case. Because case mapping is locale-dependent, i, I, dotless i
    (U+0131) and dotted I (U+0130) count as one letter, and sharp s (U+00DF) as ss. Accents and
    look-alikes, such as superscript two (U+00B2) and 2, remain distinct. The canonical spelling is
    the most frequent one, with ties going to the first in code point order.
    """
    string_keys = {
        feed: [name for name in feed.key if feed.types[name] == TEXT] for feed in FEEDS
    }
    raw_dfs = read_feeds(spark, source, [feed for feed in FEEDS if string_keys[feed]])
    spellings_df = union_all(
        df.unpivot(
            lit(feed.name).alias("feed"), string_keys[feed], "column_name", "spelling"
        )
        for feed, df in raw_dfs.items()
    )
    normalized = upper(replace(lower(trim("spelling")), lit("i\u0307"), lit("i")))
    variant_window = Window.partitionBy(
        "feed", "column_name", collate(normalized, "UNICODE")
    )
    canonical = first("spelling").over(
        variant_window.orderBy(desc("row_count"), "spelling")
    )
    return (
        spellings_df.groupBy(*spellings_df.columns)
        .agg(count("*").alias("row_count"))
        .withColumn("usual_spelling", canonical)
        .filter(col("spelling") != col("usual_spelling"))
    )


def blanked_values(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count, per column, the keys whose current value is null but was set in another delivery.

    The latest row replaces the entire record, so a source that resends partial records overwrites
    existing values with nulls.
    """
    raw_dfs = read_feeds(spark, source, feeds)
    nulled_df = union_all(_blanks(df, feed) for feed, df in raw_dfs.items())
    return nulled_df.groupBy("feed", "column_name").agg(
        count("*").alias("blanked_keys")
    )


def _blanks(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row for each key and column whose value was overwritten with null."""
    had_value = {name: quoted(f"ever_{name}") for name in feed.payload}
    latest_df = df.groupBy(*feed.key).agg(
        expr(f"max(struct({quote_columns([LOAD_DATE, *feed.payload])})) AS current"),
        *(
            expr(f"count({quoted(name)}) > 0 AS {had_value[name]}")
            for name in feed.payload
        ),
    )
    name_exprs = (
        f"if({had_value[c]} AND current.{quoted(c)} IS NULL, {c!r}, NULL)"
        for c in feed.payload
    )
    explode_expr = f"explode(array({', '.join(name_exprs)})) AS column_name"
    return latest_df.selectExpr(f"{feed.name!r} AS feed", explode_expr).filter(
        all_not_null("column_name")
    )
