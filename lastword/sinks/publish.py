"""Publish tables to fixed paths without exposing partial writes to readers.

A table targeting `x.parquet` is staged in parallel under `x/<release id>/` and then renamed into
place. The previous folder is backed up under the sibling `_replaced/<release id>/`, which readers
ignore. This module never deletes a previously published folder.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timezone
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from lastword import files
from lastword.functions.names import select_columns

log = logging.getLogger(__name__)

RELEASE_ID_PATTERN = "????????T??????-*"
# Warning threshold in bytes: one task takes minutes to write a single file larger than this.
SLOW_SINGLE_FILE = 4 * 1024**3


class FolderSwap(NamedTuple):
    """A staged folder, its target path, and the backup path for any existing target."""

    staged: str
    target: str
    replaced: str

    def carry_out(self, spark: SparkSession) -> None:
        if not files.exists(spark, self.target):
            files.rename(spark, self.staged, self.target)
            return
        files.rename(spark, self.target, self.replaced)
        try:
            files.rename(spark, self.staged, self.target)
        except Exception:
            files.rename(spark, self.replaced, self.target)
            raise


class Release:
    """A group of tables that are all staged before any of them is published.

    Use it as a context manager: unpublished staged data is removed on exit. Tables may be staged
    from multiple threads.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._own_folders: list[str] = []
        self._swaps: list[FolderSwap] = []
        self._files: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._own_folders:
            file_system, path = files.resolve(self._spark, folder)
            file_system.delete(path, True)

    def has_published(self, target: str) -> bool:
        return files.exists(self._spark, target)

    def stage(
        self, rows: DataFrame, target: str, partition_by: str | None = None
    ) -> None:
        """Stage a full overwrite of `target`."""
        staged_path = f"{self._new_staging_folder(target)}/data"
        rows.write.parquet(staged_path, partitionBy=partition_by)
        self._swaps.append(
            FolderSwap(staged_path, target, self.place_for_replaced(target))
        )

    def stage_partitions(
        self,
        rows: DataFrame,
        target: str,
        column: str,
        values: Iterable[date | int | None],
    ) -> None:
        """Stage an overwrite of a few partitions. Listed partitions with no rows are emptied."""
        staged_path = f"{self._new_staging_folder(target)}/data"
        rows.write.parquet(staged_path, partitionBy=column)
        partitions = {partition_dir_name(column, value) for value in values}
        if unexpected := set(files.list_names(self._spark, staged_path)) - partitions:
            raise ValueError(
                f"there are rows for other partitions of {target}: {sorted(unexpected)}"
            )
        base_paths = (staged_path, target, self.place_for_replaced(target))
        for partition in partitions:
            files.make_folder(self._spark, f"{staged_path}/{partition}")
            self._swaps.append(
                FolderSwap(*(f"{base}/{partition}" for base in base_paths))
            )

    def stage_file(self, rows: DataFrame, target: str) -> None:
        """Stage a table to be published as a single Parquet file instead of a folder.

        The rows are computed and written in parallel. Only the final coalesce runs in a single
        task, which takes time but streams the rows instead of holding them in memory.
        """
        staging_folder = self._new_staging_folder(target)
        staged_path = f"{staging_folder}/parts"
        rows.write.parquet(staged_path)
        if len(files.list_names(self._spark, staged_path)) > 1:
            if (
                size := files.size_in_bytes(self._spark, staged_path)
            ) > SLOW_SINGLE_FILE:
                log.warning(
                    "one task copies %d bytes into %s; a folder is faster", size, target
                )
            parts_df = read_written_table(rows, staged_path)
            staged_path = f"{staging_folder}/whole"
            parts_df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(
                staged_path
            )
        data_files = files.list_names(self._spark, staged_path)
        if len(data_files) != 1:
            raise RuntimeError(
                f"expected one data file in {staged_path}, found {len(data_files)}"
            )
        self._files[target] = f"{staged_path}/{data_files[0]}"

    def publish(self) -> None:
        """Move all staged folders and files to their target paths."""
        for swap in self._swaps:
            swap.carry_out(self._spark)
            log.info("published %s", swap.target)
        for target, staged_path in self._files.items():
            files.replace_file(self._spark, staged_path, target)
            log.info("published %s", target)
        self._swaps.clear()
        self._files.clear()

    def place_for_replaced(self, target: str) -> str:
        """Return the backup path that the existing `target` folder is moved to on publish."""
        parent, name = posixpath.split(target)
        return posixpath.join(parent, "_replaced", self._id, name)

    def _new_staging_folder(self, target: str) -> str:
        stem, extension = posixpath.splitext(target)
        if not extension:
            raise ValueError(
                f"a published name needs an extension such as .parquet: {target}"
            )
        folder = f"{stem}/{self._id}"
        if files.exists(self._spark, folder):
            raise FileExistsError(f"{target} has been staged already")
        files.make_folder(self._spark, folder)
        self._own_folders.append(folder)
        return folder


def publish_table(
    rows: DataFrame, target: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `target` and read it back."""
    with Release(rows.sparkSession) as release:
        release.stage(rows, target, partition_by)
        release.publish()
    return read_written_table(rows, target)


def publish_file(rows: DataFrame, target: str) -> DataFrame:
    """Overwrite the single Parquet file at `target` and read it back."""
    with Release(rows.sparkSession) as release:
        release.stage_file(rows, target)
        release.publish()
    return read_written_table(rows, target)


def publish_partitions(
    rows: DataFrame, target: str, column: str, values: Iterable[date | int | None]
) -> None:
    """Add or overwrite the given partitions of a table, leaving the others unchanged."""
    with Release(rows.sparkSession) as release:
        release.stage_partitions(rows, target, column, values)
        release.publish()


def partition_dir_name(column: str, value: date | int | None) -> str:
    """Return the Hive-style directory name that Spark uses for a partition."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_written_table(rows: DataFrame, path: str) -> DataFrame:
    """Read back a table written from `rows`, preserving its columns even if it is empty."""
    return select_columns(
        rows.sparkSession.read.schema(rows.schema).parquet(path), rows.columns
    )
