"""Spark session setup, shared scratch storage and concurrent job submission."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lastword import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run over all feeds generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default input size per task, about one to two million rows. Kept small because a feed row takes a
# few bytes in Parquet but over a hundred in a sort or hash table. Override with TASK_SIZE_MB_KEY.
TASK_SIZE_MB = 8
TASK_SIZE_MB_KEY = "spark.lastword.taskMegabytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_SHUFFLE_PARTITIONS = 100_000

_task_sizing_lock = Lock()
_materialized: ContextVar[list[str]] = ContextVar("materialized")


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode with `local_cores`."""
    builder = SparkSession.builder.appName("lastword").config(map=SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
                "spark.sql.files.openCostInBytes": "512k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def tune_partition_sizes(df: DataFrame) -> DataFrame:
    """Tune the session for a feed scan so that task count, not task size, grows with the input.

    Input splits and coalesced shuffle partitions only shrink, and the shuffle partition count only
    grows. The settings are not restored, because Spark reads them only when an action runs.
    """
    conf = df.sparkSession.conf
    task_bytes = int(float(conf.get(TASK_SIZE_MB_KEY, str(TASK_SIZE_MB))) * 1024**2)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
    }
    num_partitions = min(
        2 * files.get_input_bytes(df) // task_bytes + 1, MAX_SHUFFLE_PARTITIONS
    )
    with _task_sizing_lock:
        for key, max_bytes in size_limits.items():
            if _parse_byte_size(conf.get(key)) > max_bytes:
                conf.set(key, max_bytes)
        if int(conf.get(SHUFFLE_PARTITIONS_KEY)) < num_partitions:
            conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)
    return df


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH in local mode.

    On a cluster it has to be installed, or shipped with `--py-files`.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lastword-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lastword/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    df.write.parquet(scratch_dir)
    _materialized.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data `materialize` wrote in this context. Consume results before then."""
    scratch_dirs: list[str] = []
    token = _materialized.set(scratch_dirs)
    try:
        yield
    finally:
        _materialized.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = files.resolve(spark, scratch_dir)
            file_system.delete(path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    nulls = spark.range(1).select(lit(None).cast(schema).alias("row"))
    return nulls.select("row.*").filter("false")


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so small feeds don't wait for large ones.

    Results are returned in input order. A failure is raised only after all jobs have finished, so
    nothing is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as `4096`, `16m` or `64MB` to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
