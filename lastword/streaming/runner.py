"""Shared streaming utilities for reading file sources and processing each batch exactly once.

No job sets a watermark, so corrections are applied no matter how late they arrive.

Start a job with `every=None` to process the available data and stop, or with a trigger interval
such as "5 minutes" to keep it running. In both cases it resumes from its checkpoint.
"""

import json
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lastword import files
from lastword.feeds import Feed
from lastword.functions.names import quoted
from lastword.session import tune_partition_sizes
from lastword.sinks.retention import RETAINED, Retention
from lastword.sinks.state import JobState, TableVersion
from lastword.sources.footers import require_columns

# The columns required in a source's files, each given as a sequence of accepted names.
Columns = Sequence[Sequence[str]]

# Cap the batch size when processing a backlog to limit the work repeated after a failure.
MAX_BATCH_BYTES = 1024**4


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # Moved files keep their modification time, and the default maxFileAge skips week-old files.
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


def stream_feed(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Read a feed's files as a stream, resolving column aliases to the declared schema."""
    if feed.format != "parquet":
        raise ValueError(f"streams read Parquet; use refresh_snapshots for {feed.name}")
    columns = list(zip(feed.schema, columns_of(feed)))
    fields = [
        StructField(name, field.dataType) for field, names in columns for name in names
    ]
    df = tune_partition_sizes(
        stream_files(spark, f"{landing}/{feed.table}", StructType(fields))
    )
    return df.select(
        *(coalesce(*map(quoted, names)).alias(f.name) for f, names in columns)
    )


def columns_of(feed: Feed) -> Columns:
    return [feed.names_for(column) for column in feed.schema.names]


def validate_batch_columns(
    spark: SparkSession,
    state_dir: str,
    batch_id: int,
    source_columns: Sequence[Columns],
) -> None:
    """Raise if a file in the batch is missing a required column, which Spark would read as null.

    A batch doesn't expose its input files, but the checkpoint records them before the batch runs.
    """
    checkpoint = checkpoint_path(state_dir)
    prev_offsets = (
        _read_log_offsets(spark, checkpoint, batch_id - 1)
        if batch_id
        else [-1] * len(source_columns)
    )
    ranges = zip(
        source_columns,
        prev_offsets,
        _read_log_offsets(spark, checkpoint, batch_id),
        strict=True,
    )
    for source_id, (columns, prev_offset, end_offset) in enumerate(ranges):
        log_dir = f"{files.literal(checkpoint)}/sources/{source_id}"
        if log_paths := [
            f"{log_dir}/{{{n},{n}.compact}}"
            for n in range(prev_offset + 1, end_offset + 1)
        ]:
            entries_df = spark.read.schema("path string, batchId long").json(log_paths)
            new_entries = entries_df.filter(col("batchId") > prev_offset).collect()
            require_columns(
                spark, [unquote(entry.path) for entry in new_entries], columns
            )


def checkpoint_path(state_dir: str) -> str:
    return f"{state_dir}/checkpoint"


def start(
    writer: DataStreamWriter, state_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the job's state directory."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path(state_dir))
        .trigger(**trigger)
        .start()
    )


def start_incremental_stream(
    stream_df: DataFrame,
    source_columns: Sequence[Columns],
    state: JobState,
    process_batch: Callable[[DataFrame], Sequence[TableVersion]],
    every: str | None,
    retained: int = RETAINED,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` on each batch and commits the rewritten tables.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID is
    committed together with the tables, so replays are detected and skipped.

    While running, the stream deletes data it wrote that its last `retained` commits don't use.
    """
    retention = Retention(state.spark, retained)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_id = state.notes.get("batch_id", -1)
        is_same_stream = state.notes.get("stream_id", stream_id) == stream_id
        if not is_same_stream or batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"checkpoint and commits in {state.folder} don't belong together"
            )
        if batch_id == last_batch_id:
            return
        validate_batch_columns(state.spark, state.folder, batch_id, source_columns)
        try:
            batch_df.persist().count()
            tables = process_batch(batch_df)
        finally:
            batch_df.unpersist()
        state.commit(tables, stream_id=stream_id, batch_id=batch_id)
        retention.advance(
            made=(
                folder
                for table in tables
                for folder in table.folders(table.last_version)
            ),
            in_use=(folder for table in tables for folder in table.folders()),
        )

    return start(
        stream_df.writeStream.foreachBatch(process_batch_once), state.folder, every
    )


def _read_log_offsets(spark: SparkSession, checkpoint: str, batch_id: int) -> list[int]:
    """Return the batch's end offset in each source's log, or -1 for a source with no files."""
    offsets = files.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[
        2:
    ]
    return [
        -1 if offset == "-" else json.loads(offset)["logOffset"] for offset in offsets
    ]
