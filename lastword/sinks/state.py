"""Job state persisted between runs as partitioned Parquet tables and a small commit file.

A run writes only changed partitions, to `<table>/version=<id>/<column>=<value>/`, and never to a
folder that is being read. It finishes by creating `commits/<number>.json`, which records each
partition's version and the job's metadata (`notes`). Until then, readers and restarted jobs see a
consistent snapshot of the previous commit.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lastword import files
from lastword.functions.names import select_columns, quoted
from lastword.session import create_empty_df
from lastword.sinks.publish import partition_dir_name

Partition = int | None

# Up to this many partitions, one file per task per partition is cheaper than an extra shuffle.
SMALL_PARTITION_COUNT = 24


@dataclass(frozen=True)
class TableVersion:
    """One version of a table that is partitioned by an int column, such as a day or a month."""

    spark: SparkSession
    name: str
    folder: str
    schema: StructType
    partition_by: str
    versions: Mapping[str, str]
    last_version: str

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read all or selected partitions, including the `version` that wrote each row."""
        paths = self._paths(partitions)
        schema = StructType([*self.schema, StructField("version", StringType())])
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return select_columns(reader.parquet(*paths), schema.names)

    def partitions(self) -> list[Partition]:
        values = (name.partition("=")[2] for name in self.versions)
        return [int(value) if value.lstrip("-").isdigit() else None for value in values]

    def size_in_bytes(self, partition: Partition) -> int:
        return sum(
            files.size_in_bytes(self.spark, path) for path in self._paths([partition])
        )

    def file_count(self, partition: Partition) -> int:
        return sum(
            len(files.list_names(self.spark, path)) for path in self._paths([partition])
        )

    def folders(self, version: str | None = None) -> set[str]:
        """Return the partition and version folders in use, optionally filtered by `version`."""
        selected = {
            name: v for name, v in self.versions.items() if version in (None, v)
        }
        partition_paths = {
            f"{self.folder}/version={v}/{name}" for name, v in selected.items()
        }
        return partition_paths | set(map(posixpath.dirname, partition_paths))

    def just_written(self) -> Column:
        """Return a predicate on `read` output matching rows written by the latest `rewrite`."""
        return col("version") == self.last_version

    def rows_per_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count for each partition value in `df`."""
        return dict(df.groupBy(self.partition_by).count().collect())

    def gathered(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Rebalance `df` if it spans many partitions, to avoid writing small files.

        A small partition goes to one task, and adaptive query execution splits a large one.
        """
        needs_rebalance = len(partitions) > SMALL_PARTITION_COUNT
        return df.hint("rebalance", self.partition_by) if needs_rebalance else df

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        copied_df: DataFrame | None = None,
    ) -> Self:
        """Write `df` as a new version of `partitions`, which takes effect only once committed.

        `copied_df` is appended in a separate write. With a union, Spark would lose track of the
        existing sort order of `df`, and each task would buffer its rows in a second sort.
        """
        version = uuid.uuid4().hex
        folder = f"{self.folder}/version={version}"
        if partitions:
            casts = [
                f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})"
                for f in self.schema
            ]
            df.selectExpr(*casts).write.parquet(folder, partitionBy=self.partition_by)
            if copied_df is not None:
                copied_df.selectExpr(*casts).write.parquet(
                    folder, "append", self.partition_by
                )
        outdated = set(map(self._folder_name, partitions))
        versions = {
            name: v for name, v in self.versions.items() if name not in outdated
        }
        versions |= dict.fromkeys(files.list_names(self.spark, folder), version)
        return replace(self, versions=versions, last_version=version)

    def _folder_name(self, partition: Partition) -> str:
        return partition_dir_name(self.partition_by, partition)

    def _paths(self, partitions: Iterable[Partition] | None) -> list[str]:
        requested = (
            self.versions if partitions is None else map(self._folder_name, partitions)
        )
        names = sorted(self.versions.keys() & requested)
        return [f"{self.folder}/version={self.versions[name]}/{name}" for name in names]


class JobState:
    """A job's tables and metadata as of its latest commit. Assumes a single writer per job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        commits = files.list_names(spark, f"{folder}/commits")
        self.number = int(commits[-1].removesuffix(".json")) if commits else 0
        record = json.loads(files.read_text(spark, self.commit_path)) if commits else {}
        self._tables: dict[str, Any] = record.get("tables", {})
        self.notes: dict[str, Any] = record.get("notes", {})

    @property
    def commit_path(self) -> str:
        """The path of the latest commit's JSON file."""
        return self._commit_path(self.number)

    def table(
        self, name: str, schema: StructType | str, partition_by: str
    ) -> TableVersion:
        """Return the committed version of a table, or an empty one if none exists yet."""
        committed = self._tables.get(name, {"versions": {}, "last_version": ""})
        if any(
            not folder.startswith(f"{partition_by}=")
            for folder in committed["versions"]
        ):
            raise ValueError(
                f"{self.folder}/{name} is not partitioned by {partition_by}"
            )
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folder = f"{self.folder}/{name}"
        return TableVersion(self.spark, name, folder, schema, partition_by, **committed)

    def commit(self, tables: Iterable[TableVersion] = (), **notes: Any) -> None:
        """Atomically commit new table versions and metadata.

        Raises `FileExistsError` if another run has committed since this state was read.
        """
        all_tables = self._tables | {
            table.name: {
                "versions": dict(table.versions),
                "last_version": table.last_version,
            }
            for table in tables
        }
        record = {
            "number": self.number + 1,
            "tables": all_tables,
            "notes": self.notes | notes,
        }
        files.create_text_file(
            self.spark, self._commit_path(self.number + 1), json.dumps(record)
        )
        self.number, self._tables, self.notes = (
            self.number + 1,
            all_tables,
            record["notes"],
        )

    def superseded_folders(self) -> list[str]:
        """List partition folders unreferenced by the latest commit, for an operator to expire."""
        unreferenced = []
        for name, table in self._tables.items():
            for version in files.list_names(self.spark, f"{self.folder}/{name}"):
                folder = f"{self.folder}/{name}/{version}"
                unreferenced += [
                    f"{folder}/{partition}"
                    for partition in files.list_names(self.spark, folder)
                    if version != f"version={table['versions'].get(partition)}"
                ]
        return unreferenced

    def _commit_path(self, number: int) -> str:
        return f"{self.folder}/commits/{number:012d}.json"
