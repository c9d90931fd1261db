"""Track bad loads that have been withdrawn, so that snapshot jobs exclude them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lastword.feeds import Feed
from lastword.functions.days import load_day
from lastword.plans.retired import RetiredProducts
from lastword.sinks.output import Output
from lastword.sinks.state import JobState


class Withdrawals:
    """A tenant's withdrawn load date ranges, per feed. The raw feeds are never modified."""

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self._state = JobState(spark, output.state("withdrawals"))
        self.retired = RetiredProducts(spark, output)

    def periods(self, feed: Feed) -> list[str]:
        """Return the withdrawn periods as inclusive date ranges, e.g. "2024-06-01/2024-06-07"."""
        return self._state.notes.get(feed.table, [])

    def record(self, feed: Feed, first_day: date, last_day: date) -> str:
        """Record a period as withdrawn and return it. This operation is idempotent."""
        if first_day > last_day:
            raise ValueError(f"the period from {first_day} to {last_day} is empty")
        period = f"{first_day}/{last_day}"
        if period not in self.periods(feed):
            self._state.commit(**{feed.table: [*self.periods(feed), period]})
        return period

    def take_back(self, feed: Feed, first_day: date, last_day: date) -> None:
        remaining = [
            period
            for period in self.periods(feed)
            if period != f"{first_day}/{last_day}"
        ]
        if remaining == self.periods(feed):
            raise ValueError(f"the withdrawn periods of {feed.name} are {remaining}")
        self._state.commit(**{feed.table: remaining})

    def standing(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Filter withdrawn loads and retired products out of a feed's raw rows."""
        df = self.retired.taken_from(df, feed)
        periods = self.periods(feed)
        return df.filter(~loaded_in(periods)) if periods else df


def loaded_in(periods: Iterable[str]) -> Column:
    """Return a predicate for rows loaded in any of the periods; false if `load_date` is null."""
    in_any_period = lit(False)
    for period in periods:
        in_any_period |= load_day().between(*map(date.fromisoformat, period.split("/")))
    return coalesce(in_any_period, lit(False))
