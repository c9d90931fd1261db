"""Read and write feeds as CSV files with a header row, using a lossless dialect.

Quoting follows RFC 4180. An empty field is null and a quoted empty field is the empty string.
Records may span lines, so Spark reads each file in one task: split large feeds into many files.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lastword.feeds import Feed

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str | int
) -> None:
    """Write `df` to a new folder as CSV that round-trips through `read_csv`.

    Extra `options`, such as `compression`, are passed to Spark's writer.
    """
    writer = df.write.options(
        **CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT, **options
    )
    writer.partitionBy(*partition_by).csv(
        folder, lineSep="\n", nullValue="", emptyValue='""'
    )


def read_csv(
    spark: SparkSession, folder: str, feed: Feed, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with the feed's schema. Fail on a mismatched header or malformed record."""
    return (
        _reader(spark, line_sep)
        .schema(feed.schema)
        .options(
            enforceSchema=False, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
        )
        .csv(folder, recursiveFileLookup=True)
    )


def read_csv_fields(
    spark: SparkSession, paths: Sequence[str], field_count: int, line_sep: str = "\n"
) -> DataFrame:
    """Read `field_count` string columns, plus `malformed` for records with a different count."""
    columns = [*(f"field_{n}" for n in range(field_count)), "malformed"]
    reader = _reader(spark, line_sep).schema(
        ", ".join(f"{name} string" for name in columns)
    )
    return reader.csv(list(paths), columnNameOfCorruptRecord="malformed")


def _reader(spark: SparkSession, line_sep: str) -> DataFrameReader:
    # Unquoted empty fields are always null. The default nullValue would make "" null as well.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep=line_sep, nullValue=null_sentinel
    )
