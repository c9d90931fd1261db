"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

    spark-submit --py-files lastword.zip corpus_pipeline.py SOURCE FOLDER

SOURCE contains the `documents`, `labels` and `benchmark` tables. Each stage reads the full output
of the previous stage and checkpoints its own output to FOLDER as Parquet.

Every stage treats null text as empty, never truncates text, and returns an empty table for empty
input. All stages except the last preserve their input columns, regardless of name, and inspect
only `doc_id` and `text`.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from lastword import build_session, files
from lastword.llm.contamination import drop_contaminated, with_fragments
from lastword.llm.frames import release_memory
from lastword.llm.near_duplicates import drop_near_duplicates
from lastword.llm.queries import round_trip_digests, toxicity_model
from lastword.llm.repeated_lines import drop_repeated_lines
from lastword.session import new_scratch_path, tidy_scratch
from lastword.sources.tables import read_raw_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(prepare: Stage) -> Stage:
    """Wrap a stage to release memory before it runs and again before its result is written."""

    @wraps(prepare)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        result = prepare(spark, docs, sf_dir)
        release_memory(spark)
        return result

    return wrapper


@_with_memory_release
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the source's `labels` table.

    Rows are scored on text only, so duplicate rows get the same result and ids may be null.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


@_with_memory_release
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and recompute `n_chars`.

    No rows are dropped. Rows with the same id are treated as one document, and rows with a null id
    keep all their lines.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_memory_release
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all texts that are empty at this stage.
    """
    return drop_near_duplicates(docs)


@_with_memory_release
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the source's benchmark, or a long fragment of one.

    Fragments are matched because line deduplication has already removed lines from later copies of
    an item. Rows are checked on text only, so duplicates get the same result and ids may be null.
    """
    return drop_contaminated(
        docs, with_fragments(read_raw_table(spark, sf_dir, "benchmark"))
    )


@_with_memory_release
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, digests of the ids and decoded text, and `ids`.

    Duplicate rows and null document ids are preserved. Empty text produces no token ids.
    """
    return round_trip_digests(docs, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply STAGES to the source documents and return the output of the final stage.

    Stage outputs are written under `folder`, which defaults to a new path in the shared scratch
    directory. Pass the folder of an interrupted run to resume after its last completed stage.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{folder}/{name}/FINISHED"
        if not files.exists(spark, marker_path):
            attempt = f"attempt-{len(files.list_names(spark, f'{folder}/{name}')) + 1}.parquet"
            with tidy_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}/{attempt}")
            files.create_text_file(spark, marker_path, attempt)
        attempt = files.read_text(spark, marker_path)
        docs = spark.read.parquet(files.literal(f"{folder}/{name}/{attempt}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("folder", help="where the stages are written")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.source, args.folder)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
