"""Read comments with their author, timestamp and upvote count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, json_object_keys, trim
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lastword import files
from lastword.sources.footers import require_columns
from lastword.sources.layout import MissingColumnError
from lastword.sources.tables import read_raw_table

COMMENTS_SCHEMA = StructType(
    [
        StructField("author", StringType()),
        StructField("upvotes", DoubleType()),
        StructField("written_at", TimestampNTZType()),
    ]
)


def read_comments(spark: SparkSession, source: str) -> DataFrame:
    """Read the `events` table as one comment per row. `author` keeps its source data type."""
    return read_raw_table(spark, source, "events").select(
        col("user_id").alias("author"),
        col("value").cast("double").alias("upvotes"),
        col("ts").cast("timestamp_ntz").alias("written_at"),
    )


def read_comments_file(
    spark: SparkSession, path: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Read a staged comments file or folder: Parquet for `.parquet` paths, otherwise JSON Lines.

    `column_map` maps output columns to source field names. Raises `SchemaMismatchError` if a file
    is missing a field. JSON records may omit nulls, but each field must appear in every file.
    """
    fields = [
        StructField(name, COMMENTS_SCHEMA[column].dataType)
        for column, name in column_map.items()
    ]
    reader = spark.read.schema(StructType(fields))
    if path.rstrip("/").endswith(".parquet"):
        comments_df = reader.parquet(path)
        require_columns(
            spark,
            files.get_input_paths(comments_df),
            [[name] for name in column_map.values()],
        )
        return comments_df.toDF(*column_map)
    lines_by_file = (
        spark.read.text(path).filter(trim("value") != "").groupBy("_metadata.file_path")
    )
    for name in column_map.values():
        has_field = bool_or(array_contains(json_object_keys("value"), name)).alias(
            "found"
        )
        if invalid_file := lines_by_file.agg(has_field).filter("NOT found").first():
            raise MissingColumnError(f"{invalid_file[0]} lacks the field {name}")
    return reader.json(path, mode="FAILFAST").toDF(*column_map)
