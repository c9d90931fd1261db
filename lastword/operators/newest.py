"""Deduplication used by every snapshot: keep the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from lastword.feeds import LOAD_DATE, Feed
from lastword.functions.names import quote_columns, select_columns, quoted


def newest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = (LOAD_DATE,)
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key, breaking ties on the remaining columns.

    Null is a valid key value and sorts below all other values. The ordering is total, so the
    result doesn't depend on row order, partitioning or task retries.

    Spark applies the rank filter both before and after the shuffle, so each input task shuffles at
    most one row per key, regardless of the number of duplicates.
    """
    if not key_cols:
        raise ValueError("the key needs at least one column")
    tiebreakers = [
        _sortable_expr(field)
        for field in df.schema
        if field.name not in {*key_cols, *order_by}
    ]
    order_clause = ", ".join(
        f"{column} DESC NULLS LAST" for column in (*map(quoted, order_by), *tiebreakers)
    )
    if not order_clause:
        return df.distinct()
    rank_expr = f"row_number() OVER (PARTITION BY {quote_columns(key_cols)} ORDER BY {order_clause}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def current_rows(
    raw_df: DataFrame, feed: Feed, payload_cols: Sequence[str] | None = None
) -> DataFrame:
    """Build a feed's snapshot: the latest raw row for each key, without `load_date`.

    Pass `payload_cols` to return only the key and those columns.
    """
    payload_cols = feed.payload if payload_cols is None else payload_cols
    pruned_df = select_columns(
        raw_df, [*feed.key, LOAD_DATE, *get_tiebreak_columns(feed, payload_cols)]
    )
    output_cols = [
        column
        for column in feed.columns
        if column in feed.key or column in payload_cols
    ]
    return select_columns(newest_per_key(pruned_df, feed.key), output_cols)


def get_tiebreak_columns(feed: Feed, payload_cols: Sequence[str]) -> list[str]:
    """Return the payload columns needed to break ties when selecting `payload_cols`.

    Ties are broken in schema order, so columns after the last requested one can't affect the
    result and need not be read or shuffled.
    """
    return feed.payload[
        : max((feed.payload.index(column) + 1 for column in payload_cols), default=0)
    ]


def _sortable_expr(field: StructField) -> str:
    column = quoted(field.name)
    return column if _is_orderable(field.dataType) else f"CAST({column} AS STRING)"


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
