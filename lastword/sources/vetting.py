"""Read and validate input files of any format, flagging invalid rows instead of failing the job."""

import csv
import operator
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_keys,
    map_values,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    struct,
    to_json,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from lastword import files
from lastword.feeds import TEXT, Feed
from lastword.operators.joins import union_all
from lastword.session import create_empty_df, materialize, tune_partition_sizes
from lastword.sources.footers import group_files_by_schema
from lastword.sources.layout import (
    SchemaMismatchError,
    ColumnTypeError,
    build_conversions,
)
from lastword.sources.text_files import read_csv_fields

# If both error codes apply, the first in alphabetical order is reported.
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"


def validate_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read and validate files in the feed's format, and materialize the result for reuse.

    Each record produces a row with the feed's columns, its source `file`, and an error code in
    `fault` (null if valid). Invalid rows also keep their raw values as JSON in `record`. File-level
    status rows, with `is_record` set to false, ensure that empty files are represented too.
    """
    validate_fn = {"parquet": _validate_parquet, "json": _validate_json_lines}.get(
        feed.format, _validate_csv
    )
    base_dfs = [
        create_empty_df(spark, feed.schema.add("record", TEXT)),
        _build_file_status_rows(spark, paths, None),
    ]
    df = union_all([*base_dfs, *(validate_fn(spark, paths, feed) if paths else ())])
    return tune_partition_sizes(materialize(df, "vetted"))


def read_files_strict(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> DataFrame:
    """Read files in the feed's format, raising `SchemaMismatchError` if any fails validation."""
    validated_df = validate_files(spark, paths, feed)
    if (
        invalid_row := validated_df.filter(isnotnull("fault"))
        .select("fault", "file")
        .first()
    ):
        raise SchemaMismatchError(
            f"{invalid_row.fault.replace('_', ' ')} in {invalid_row.file}"
        )
    return validated_df.filter("is_record").select(*feed.schema.names)


def _validate_parquet(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> Iterator[DataFrame]:
    for schema, group_paths in group_files_by_schema(spark, paths).items():
        if not schema.names:
            yield _build_file_status_rows(spark, group_paths, MISSING_COLUMN)
            continue
        df = spark.read.schema(schema).parquet(*map(files.literal, group_paths))
        yield from _convert_and_validate(
            df.withColumn("_file", _input_file_path()),
            schema,
            group_paths,
            feed,
            lit(None),
        )


def _validate_csv(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> Iterator[DataFrame]:
    lines_df = spark.read.text(list(map(files.literal, paths))).filter(
        "_metadata.file_block_start = 0"
    )
    numbered_df = lines_df.withColumns(
        {"file": _input_file_path(), "n": monotonically_increasing_id()}
    )
    headers_df = numbered_df.groupBy("file").agg(min_by("value", "n").alias("header"))
    for header, group_paths in (
        headers_df.groupBy("header").agg(collect_list("file")).collect()
    ):
        names = next(csv.reader([header])) or [""]
        line_sep = "\r\n" if feed.format == "csv_crlf" else "\n"
        df = read_csv_fields(
            spark, list(map(files.literal, group_paths)), len(names), line_sep
        )
        schema = StructType([StructField(name, TEXT) for name in names])
        df = df.withColumn("_file", _input_file_path()).toDF(
            *names, "_malformed", "_file"
        )
        yield from _convert_and_validate(
            df, schema, group_paths, feed, when(isnotnull("_malformed"), WRONG_TYPE)
        )


def _validate_json_lines(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> Iterator[DataFrame]:
    """Validate that each line is a JSON object containing all columns. Nulls must be explicit."""
    lines_df = spark.read.text(list(map(files.literal, paths))).filter(
        trim("value") != ""
    )
    parsed_df = lines_df.select(
        _input_file_path().alias("_file"),
        "value",
        from_json("value", "map<string, string>").alias("fields"),
    ).withColumn("names", transform(map_keys("fields"), lambda name: lower(name)))

    def find_field_position(column: str) -> Column:
        alias_positions = (
            array_position("names", name) for name in feed.names_for(column)
        )
        return coalesce(*map(nullifzero, alias_positions))

    positions = {column: find_field_position(column) for column in feed.schema.names}
    has_all_columns = reduce(
        operator.and_, (pos.isNotNull() for pos in positions.values())
    )
    raw_df = parsed_df.select(
        "_file",
        when(~has_all_columns, col("value")).alias("_malformed"),
        *(
            get(map_values("fields"), (pos - 1).cast("int")).alias(c)
            for c, pos in positions.items()
        ),
    )
    schema = StructType([StructField(name, TEXT) for name in positions])
    error_code = when(isnotnull("_malformed"), MISSING_COLUMN)
    yield from _convert_and_validate(
        raw_df, schema, paths, replace(feed, source_names={}), error_code
    )


def _convert_and_validate(
    df: DataFrame,
    schema: StructType,
    paths: Sequence[str],
    feed: Feed,
    error_code: Column,
) -> Iterator[DataFrame]:
    """Cast and validate rows from files that share a schema. `error_code` flags known errors."""
    try:
        conversions = build_conversions(
            schema, feed, allow_text=feed.format != "parquet"
        )
    except SchemaMismatchError as error:
        reason = WRONG_TYPE if isinstance(error, ColumnTypeError) else MISSING_COLUMN
        yield _build_file_status_rows(df.sparkSession, paths, reason)
        conversions, error_code = [], lit(reason)
    else:
        is_valid = reduce(
            operator.and_, (conversion.fits for conversion in conversions)
        )
        error_code = coalesce(error_code, when(~is_valid, WRONG_TYPE))
    yield df.select(
        *(conversion.converted.alias(conversion.name) for conversion in conversions),
        col("_file").alias("file"),
        error_code.alias("fault"),
        when(error_code.isNotNull(), to_json(struct("*").dropFields("_file"))).alias(
            "record"
        ),
        lit(True).alias("is_record"),
    )


def _build_file_status_rows(
    spark: SparkSession, paths: Sequence[str], error_code: str | None
) -> DataFrame:
    paths_df = spark.createDataFrame(pa.table({"file": pa.array(paths, pa.string())}))
    return paths_df.withColumns(
        {"fault": lit(error_code).cast(TEXT), "is_record": lit(False)}
    )


def _input_file_path() -> Column:
    """Return the URI-decoded path of each row's input file."""
    return url_decode(F.replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
