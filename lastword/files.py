"""File utilities that work on any file system Spark can write to."""

import posixpath
import re
import uuid
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Spark estimates the size of a table without statistics in the exabyte range.
UNKNOWN_SIZE = 2**56


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its scheme and host so that every reader resolves it the same way."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted names in `folder`, excluding marker and hidden files; [] if it is missing."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    paths = file_util.stat2Paths(file_system.listStatus(hadoop_path))
    names = map(posixpath.basename, _fetch_string_array(spark, paths))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list non-hidden files as a DataFrame of `path` values, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths_df = reader.load([literal(folder) for folder in folders]).select("path")
    return paths_df.coalesce(spark.sparkContext.defaultParallelism)


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a plain scan from its plan statistics, or 0 if unknown."""
    if df.isStreaming:
        return 0
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < UNKNOWN_SIZE else 0


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the paths of the DataFrame's input files."""
    return [
        unquote(uri)
        for uri in _fetch_string_array(df.sparkSession, df._jdf.inputFiles())
    ]


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to a PyArrow file system and path, for use on executors."""
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def glob_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the directories under `folder` that match a glob pattern."""
    file_system, glob = resolve(spark, f"{literal(folder)}/{pattern}")
    statuses = file_system.globStatus(glob) or ()
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def has_partition_folders(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains Hive-style `<column>=<value>` partition directories."""
    return bool(glob_folders(spark, path, "*=*"))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, src = resolve(spark, path)
    _, dst = resolve(spark, new_path)
    if file_system.exists(dst):
        raise FileExistsError(new_path)
    file_system.mkdirs(dst.getParent())
    if not file_system.rename(src, dst):
        raise OSError(f"could not rename {path} to {new_path}")


def replace_file(spark: SparkSession, path: str, target: str) -> None:
    """Atomically replace `target` with the file at `path`, so the target is never missing."""
    file_system, src = resolve(spark, path)
    _, dst = resolve(spark, target)
    if file_system.isDirectory(dst):
        raise IsADirectoryError(target)
    if file_system.getUri().getScheme() == "file":
        # The raw file system renames atomically; the checksummed one moves the data file and its
        # checksum file separately.
        if not file_system.getRawFileSystem().rename(src, dst):
            raise OSError(f"could not rename {path} to {target}")
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(src, dst, options)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if the path already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def _fetch_string_array(spark: SparkSession, array: JavaObject) -> list[str]:
    """Fetch a Java array in bulk. Per-element Py4J calls would take minutes on a large listing."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []
