"""Per-tenant output paths."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lastword.feeds import Feed
from lastword.session import new_scratch_path


@dataclass(frozen=True)
class Output:
    """A tenant's directory layout under an output root."""

    root: str
    tenant: str = "default"

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the output root must not be empty")
        if not self.tenant or "/" in self.tenant or self.tenant.startswith((".", "_")):
            raise ValueError(f"{self.tenant!r} can't be the name of a tenant's folder")

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.tenant}"

    def snapshot(self, feed: Feed) -> str:
        """Return the stable path from which consumers read a feed's snapshot."""
        return f"{self.folder}/{feed.snapshot_path}"

    def table(self, name: str) -> str:
        """Return the stable path of a derived table."""
        return f"{self.folder}/tables/{name}.parquet"

    def model(self, name: str) -> str:
        """Return the stable path of a model. Models are stored as tables."""
        return f"{self.folder}/models/{name}.parquet"

    def state(self, job_name: str) -> str:
        """Return the directory where a job persists its state between runs."""
        return f"{self.folder}/state/{job_name}"


def resolve_output(spark: SparkSession, output: Output | None) -> Output:
    """Return `output`, defaulting to a new scratch location for a trial run."""
    return output or Output(new_scratch_path(spark, "output"))
