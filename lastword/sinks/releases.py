"""Publish snapshots as numbered releases, for storage that does not support folder renames.

Each snapshot is written once to `<tenant>/releases/<feed>/<version>/` and never moved or modified.
A small commit record in `<tenant>/releases/commits/` then atomically makes all snapshots of a
release current. Readers use the highest-numbered commit, so they need no database, are isolated
from later releases, and see a complete release even if a job was interrupted.
"""

import posixpath
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lastword import files
from lastword.feeds import Feed
from lastword.sinks.retention import RETAINED, Retention
from lastword.sinks.state import JobState


class CurrentRelease:
    """The latest release at construction time. `number` is 0 if no release exists yet."""

    def __init__(self, spark: SparkSession, tenant_folder: str) -> None:
        self.record = JobState(spark, f"{tenant_folder}/releases")
        self.number = self.record.number
        self.retained: list[dict[str, str]] = self.record.notes.get("retained", [{}])

    def folder(self, feed: Feed) -> str:
        if feed.name not in self.retained[-1]:
            raise FileNotFoundError(
                f"{self.record.folder} has no release of {feed.name}"
            )
        return f"{self.record.folder}/{self.retained[-1][feed.name]}"

    def stored_versions(self, feed_name: str) -> list[str]:
        names = files.list_names(self.record.spark, f"{self.record.folder}/{feed_name}")
        return [f"{feed_name}/{name}" for name in names]

    def expired_folders(self) -> list[str]:
        """Return the snapshot folders that no retained release references."""
        feed_names = set(files.list_names(self.record.spark, self.record.folder)) - {
            "commits"
        }
        stored = {
            version for name in feed_names for version in self.stored_versions(name)
        }
        expired = stored.difference(*(release.values() for release in self.retained))
        return [f"{self.record.folder}/{version}" for version in sorted(expired)]


class Releases:
    """A tenant's release history, in which the latest `retained` releases stay readable.

    Older releases are deleted only if this instance created them. Those from previous runs are
    only listed, by `expendable_folders`.
    """

    def __init__(
        self, spark: SparkSession, tenant_folder: str, retained: int = RETAINED
    ) -> None:
        self.spark = spark
        self.tenant_folder = tenant_folder
        self.retained = retained
        self.retention = Retention(spark, retained)

    def current(self) -> CurrentRelease:
        return CurrentRelease(self.spark, self.tenant_folder)

    def draft(self) -> "Draft":
        return Draft(self)


class Draft:
    """An uncommitted release, used like `sinks.publish.Release`.

    A feed with no staged data keeps its snapshot from the previous release.
    """

    def __init__(self, releases: Releases) -> None:
        self._releases = releases
        self._previous = releases.current()
        self._folder = self._previous.record.folder
        self._version = f"{self._previous.number + 1:06d}-{uuid.uuid4().hex}"
        self._staged: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for version in self._staged.values():
            file_system, path = files.resolve(
                self._releases.spark, f"{self._folder}/{version}"
            )
            file_system.delete(path, True)

    def has_published(self, target: str) -> bool:
        return _feed_name(target) in self._previous.retained[-1]

    def stage(
        self, df: DataFrame, target: str, partition_by: str | None = None
    ) -> None:
        """Stage a new snapshot version for the feed identified by the fixed path `target`."""
        version = self._staged[_feed_name(target)] = (
            f"{_feed_name(target)}/{self._version}"
        )
        df.write.parquet(f"{self._folder}/{version}", partitionBy=partition_by)

    def publish(self) -> None:
        # Exclude these folders from cleanup: they may be in use even if the commit reports failure.
        staged, self._staged = self._staged, {}
        if not staged:
            return
        release = self._previous.retained[-1] | staged
        retained = [*self._previous.retained, release][-self._releases.retained :]
        self._previous.record.commit(retained=retained)
        self._releases.retention.advance(
            made=(f"{self._folder}/{version}" for version in staged.values()),
            in_use=(f"{self._folder}/{version}" for version in release.values()),
        )


def _feed_name(target: str) -> str:
    return posixpath.basename(posixpath.dirname(target))
