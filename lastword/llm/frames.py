"""Shared helpers for corpus operators: text UDFs, size-limited broadcasts and materialization."""

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    java_method,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from lastword.session import materialize, add_package_to_worker_path

BATCH_BYTES = 1 << 20
BROADCAST_BYTES = 64 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def resolve_tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path, resolving relative paths against TOKENIZER_DIR."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size if unset."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def release_memory(spark: SparkSession) -> None:
    """Trigger garbage collection on the executor JVMs to release unused memory.

    Otherwise, a heap that grew during one step stays at its peak size, leaving the next step's
    Python workers little headroom within the executor memory limit.
    """
    num_cores = spark.sparkContext.defaultParallelism
    collect_garbage = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(num_cores, numPartitions=num_cores).select(collect_garbage).collect()


def with_batch_columns(
    df: DataFrame, compute: Callable[..., pa.StructArray], columns: str, *inputs: Column
) -> DataFrame:
    """Add `columns` (a DDL schema) by applying `compute` to Arrow batches of the input columns.

    Existing columns with the same names are replaced. All others stay in the JVM and pass through.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(columns)
    batch_udf = arrow_udf(lambda *batches: compute(*batches), schema)
    struct_col = f"computed_{uuid.uuid4().hex}"
    computed = df.withColumn(struct_col, batch_udf(*inputs))
    return computed.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def with_text_columns(
    docs: DataFrame, compute: Callable[[str], tuple], columns: str
) -> DataFrame:
    """Add `columns` (a DDL schema) by applying `compute` to the full text of each row."""
    row_type = to_arrow_type(StructType.fromDDL(columns))

    def compute_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array([compute(text) for text in texts.to_pylist()], row_type)

    return with_batch_columns(docs, compute_batch, columns, sanitized_text())


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory with shuffle file cleanup enabled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most BROADCAST_BYTES.

    This avoids shuffling document text when joining it to a small result table; larger tables are
    left to a shuffle join. `payload_bytes` is the size of a row's variable-length values.
    Estimating the size scans `df`, so pass a materialized DataFrame.
    """
    row_bytes = lit(16 + 8 * len(df.columns)) + payload_bytes
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df
