"""Inspect the schema of every Parquet file in a delivery.

Spark infers a folder's schema from one file and fills columns missing from other files with null.
For a key column, that would collapse distinct keys into one snapshot row, so all footers are read.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5
from pyspark.sql.types import StructType

from lastword import files
from lastword.feeds import Feed
from lastword.operators.joins import union_all
from lastword.session import (
    create_empty_df,
    run_in_parallel,
    add_package_to_worker_path,
    tune_partition_sizes,
)
from lastword.sources.layout import (
    SchemaMismatchError,
    MissingColumnError,
    conform_to_schema,
)

# Up to this many files, reading footers on the driver is faster than starting a Spark job.
SMALL_FILE_COUNT = 32


def read_parquet_files(
    spark: SparkSession,
    paths: Sequence[str],
    feed: Feed,
    allow_drift: bool = False,
    **options: str,
) -> DataFrame:
    """Read files and conform them to the feed's schema, with one scan per distinct file schema."""
    dfs = []
    for schema, group_paths in group_files_by_schema(spark, paths).items():
        df = (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*map(files.literal, group_paths))
        )
        try:
            dfs.append(conform_to_schema(tune_partition_sizes(df), feed, allow_drift))
        except SchemaMismatchError as error:
            raise type(error)(f"{error}, in {group_paths[0]}") from None
    return union_all(dfs) if dfs else create_empty_df(spark, feed.schema)


def require_columns(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[Sequence[str]]
) -> None:
    """Validate that every file has each column under exactly one of its aliases."""
    for schema, group_paths in group_files_by_schema(spark, paths).items():
        for aliases in columns:
            matches = [
                name for name in schema.names if name.lower() in map(str.lower, aliases)
            ]
            if not matches:
                raise MissingColumnError(
                    f"{group_paths[0]} lacks the column {aliases[0]}"
                )
            if len(matches) > 1:
                raise SchemaMismatchError(
                    f"{group_paths[0]} has several columns that could be {aliases[0]}"
                )


def group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group files by schema. Non-Parquet files are grouped under an empty schema.

    For large file lists, executors read the footers with pyarrow. Any that pyarrow cannot access,
    because only Hadoop has the required library or credentials, are read on the driver instead.
    """
    footers = dict.fromkeys(paths)
    if len(paths) > SMALL_FILE_COUNT:
        paths_df = spark.createDataFrame(pa.table({"path": list(paths)}))
        footers |= _read_footers_distributed(paths_df).collect()
    unread_paths = [path for path, footer in footers.items() if footer is None]
    footers |= zip(
        unread_paths,
        run_in_parallel(spark, lambda path: _footer(spark, path), unread_paths),
    )
    paths_by_footer = defaultdict(list)
    paths_by_schema = defaultdict(list)
    for path, footer in footers.items():
        paths_by_footer[footer].append(path)
    for footer, group_paths in paths_by_footer.items():
        schema = (
            spark.read.parquet(files.literal(group_paths[0])).schema
            if footer
            else StructType()
        )
        paths_by_schema[schema] += group_paths
    return paths_by_schema


def has_uniform_schema(df: DataFrame, folder: str) -> bool:
    """Return whether all input files of `df` are known to share a schema.

    Large file listings are not collected to the driver.
    """
    spark = df.sparkSession
    file_count = files.count_input_files(df)
    if file_count <= SMALL_FILE_COUNT:
        return (
            file_count == 1
            or len({_footer(spark, path) for path in files.get_input_paths(df)}) == 1
        )
    footers = (
        _read_footers_distributed(files.list_files(spark, folder))
        .select("footer")
        .distinct()
        .take(2)
    )
    return len(footers) == 1 and footers[0].footer is not None


def _read_footers_distributed(paths_df: DataFrame) -> DataFrame:
    """Return each `path` with its schema hash in `footer`, or null if a task could not read it."""
    add_package_to_worker_path(paths_df.sparkSession)
    repartitioned_df = paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism
    )
    footers_df = repartitioned_df.mapInArrow(
        _add_footer_digests, "path string, footer string"
    )
    return footers_df.withColumn("footer", md5("footer"))


def _add_footer_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_footer_schema(path: str) -> str | None:
        try:
            file_system, arrow_path = files.resolve_arrow_path(path)
            schema = pq.read_metadata(arrow_path, filesystem=file_system).schema
        except (OSError, pa.ArrowException):
            return None
        return "".join(map(repr, schema))

    for batch in batches:
        footers = pa.array(
            map(read_footer_schema, batch["path"].to_pylist()), pa.string()
        )
        yield batch.append_column("footer", footers)


def _footer(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = files.resolve(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        footer = reader.readFooter(file_system.getConf(), hadoop_path)
    except Py4JJavaError as error:
        if "is not a Parquet file" in str(error.java_exception):
            return ""
        raise
    return footer.getFileMetaData().getSchema().toString()
