"""Conform source columns to the names, order and types in a feed's declared schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lastword.feeds import LOAD_DATE, Feed
from lastword.functions.names import quoted

TYPE_FAMILIES = (NumericType, (DateType, TimestampType, TimestampNTZType))


class SchemaMismatchError(ValueError):
    """The source columns cannot be conformed to the feed's schema."""


class MissingColumnError(SchemaMismatchError):
    """A required column is missing from the source data."""


class ColumnTypeError(SchemaMismatchError):
    """A source column has an incompatible data type."""


class ColumnConversion(NamedTuple):
    """A column's source value (`delivered`), cast value (`converted`) and validity (`fits`)."""

    name: str
    delivered: Column
    converted: Column
    fits: Column


def conform_to_schema(
    df: DataFrame, feed: Feed, allow_drift: bool = False
) -> DataFrame:
    """Select the feed's columns, including `load_date`, and drop any others.

    Name matching is case-insensitive and accepts source system aliases. Numeric and temporal
    columns are cast to their declared types, and a lossy cast fails the job.

    Raises `SchemaMismatchError` for a missing column or an incompatible type. With `allow_drift`,
    missing payload columns are null and strings are parsed; the key and `load_date` stay required.
    """
    if df.schema == feed.schema and not feed.source_names:
        return df
    conversions = build_conversions(
        df.schema, feed, allow_text=allow_drift, allow_missing=allow_drift
    )
    select_exprs = []
    for name, source_col, cast_col, is_valid in conversions:
        target_type = feed.schema[name].dataType.simpleString()
        error_prefix = lit(
            f"{feed.table}.{name} has a value that is no {target_type}: "
        )
        cast_error = raise_error(concat(error_prefix, source_col.cast("string")))
        select_exprs.append(when(is_valid, cast_col).otherwise(cast_error).alias(name))
    return df.select(*select_exprs)


def build_conversions(
    source_schema: StructType,
    feed: Feed,
    allow_text: bool = False,
    allow_missing: bool = False,
) -> list[ColumnConversion]:
    """Build a conversion for each feed column. Missing columns are reported before type errors."""
    source_fields = {
        name: _find_source_field(source_schema, name, feed)
        for name in feed.schema.names
    }
    for name, field in source_fields.items():
        if field is None and (not allow_missing or name in (*feed.key, LOAD_DATE)):
            raise MissingColumnError(
                f"{feed.table} lacks the column {feed.names_for(name)[0]}"
            )
    return [
        _build_conversion(source_fields[target.name], target, feed, allow_text)
        for target in feed.schema
    ]


def rename_to_published_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename a snapshot's columns to the tenant's published column names."""
    if not feed.published_names:
        return df
    return df.toDF(*(feed.published_names.get(name, name) for name in df.columns))


def _find_source_field(
    source_schema: StructType, name: str, feed: Feed
) -> StructField | None:
    for alias in feed.names_for(name):
        matches = [field for field in source_schema if field.name.lower() == alias]
        if len(matches) > 1:
            raise SchemaMismatchError(
                f"{feed.table} has several columns that could be {name}"
            )
        if matches:
            return matches[0]
    return None


def _build_conversion(
    source_field: StructField | None,
    target_field: StructField,
    feed: Feed,
    allow_text: bool,
) -> ColumnConversion:
    source_col = lit(None) if source_field is None else col(quoted(source_field.name))
    source_type = NullType() if source_field is None else source_field.dataType
    target_type = target_field.dataType
    cast_col = (
        source_col if source_type == target_type else source_col.try_cast(target_type)
    )
    if source_type in (target_type, NullType()):
        is_valid = lit(True)
    elif any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in TYPE_FAMILIES
    ):
        is_valid = cast_col.try_cast(source_type).eqNullSafe(source_col)
    elif allow_text and StringType() in (source_type, target_type):
        is_valid = source_col.isNull() | cast_col.isNotNull()
    else:
        raise ColumnTypeError(
            f"{feed.table}.{source_field.name} is {source_type.simpleString()}, "
            f"not {target_type.simpleString()}"
        )
    return ColumnConversion(target_field.name, source_col, cast_col, is_valid)
