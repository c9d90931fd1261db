"""Snapshots that a tenant defines in a TOML file instead of in code.

The file specifies the `feed`, its `key`, the additional `columns` to keep and, optionally, a `name`
to publish under instead of overwriting the feed's default snapshot. The feed can be any table
`input_<feed>` with a `load_date` column. See `price_by_type.toml`.
"""

import re
import tomllib
from dataclasses import dataclass
from importlib import resources
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lastword import files
from lastword.feeds import LOAD_DATE, TABLE_PREFIX, Feed
from lastword.plans.snapshots import publish_snapshot
from lastword.plans.withdrawals import Withdrawals
from lastword.sinks.output import Output, resolve_output
from lastword.sources.tables import read_raw_table, read_feed
from lastword.tenants import ConfigError


@dataclass(frozen=True)
class SnapshotConfig:
    """A validated snapshot configuration, with all names lowercased."""

    name: str
    feed: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    @classmethod
    def from_toml(cls, text: str) -> Self:
        settings = tomllib.loads(text)
        if unknown_settings := sorted(
            settings.keys() - {"name", "feed", "key", "columns"}
        ):
            raise ConfigError(f"unknown settings {unknown_settings}")
        feed = _normalize_name(settings.get("feed"))
        key_cols, payload_cols = (
            _normalize_names(settings.get(setting, []))
            for setting in ("key", "columns")
        )
        if not key_cols:
            raise ConfigError("the key must list at least one column")
        if len({*key_cols, *payload_cols, LOAD_DATE}) <= len(key_cols) + len(
            payload_cols
        ):
            raise ConfigError(
                f"no column may be listed twice, and {LOAD_DATE} not at all"
            )
        return cls(
            _normalize_name(settings.get("name", feed)), feed, key_cols, payload_cols
        )

    def as_feed(self, schema: StructType, name: str) -> Feed:
        """Build a `Feed` from the configured columns, taking their data types from `schema`."""
        column_types = {field.name.lower(): field.dataType for field in schema}
        required_cols = (*self.key, *self.columns)
        if missing_cols := [
            column for column in required_cols if column not in column_types
        ]:
            raise ConfigError(
                f"{TABLE_PREFIX}{self.feed} has no columns {missing_cols}"
            )
        return Feed(
            name, self.key, {column: column_types[column] for column in required_cols}
        )


def configured_snapshot(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    config: str | None = None,
) -> DataFrame:
    """Publish the snapshot defined in a TOML file; by default, prices with their type in the key.

    Ties on `load_date` are broken by the configured `columns` in listed order, greatest value first.
    """
    if config is None:
        text = (
            resources.files(__package__)
            .joinpath("price_by_type.toml")
            .read_text("utf-8")
        )
    else:
        text = files.read_text(spark, config)
    settings = SnapshotConfig.from_toml(text)
    output = resolve_output(spark, output)
    raw_df = read_raw_table(spark, source, TABLE_PREFIX + settings.feed)
    source_feed = settings.as_feed(raw_df.schema, settings.feed)
    active_df = Withdrawals(spark, output).standing(
        read_feed(spark, source, source_feed), source_feed
    )
    return publish_snapshot(
        active_df, settings.as_feed(raw_df.schema, settings.name), output
    )


def _normalize_name(value: object) -> str:
    if not isinstance(value, str) or not re.fullmatch(r"[^\W_]\w*", value):
        raise ConfigError(f"expected the name of a feed or column, found {value!r}")
    return value.lower()


def _normalize_names(values: object) -> tuple[str, ...]:
    if not isinstance(values, list):
        raise ConfigError(f"expected a list of columns, found {values!r}")
    return tuple(map(_normalize_name, values))
