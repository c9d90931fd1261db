"""Queries that apply the LLM operators to source tables and report large outputs as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lastword.llm.byte_bpe import encode_and_decode
from lastword.llm.contamination import find_leaks
from lastword.llm.frames import sanitized_text
from lastword.llm.licenses import find_license_notices
from lastword.llm.near_duplicates import near_duplicate_classes
from lastword.llm.neighbours import build_graph
from lastword.llm.personal_data import KINDS, find_personal_data
from lastword.llm.repeated_lines import apply_keep_bitmaps, line_keep_bitmaps
from lastword.llm.token_counts import count_tokens
from lastword.llm.token_files import read_documents, write_token_files
from lastword.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from lastword.session import new_scratch_path
from lastword.sources.tables import read_raw_table

# Phrases whose exact matches are counted and located in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
CONTEXT_LENGTH = 2048
END_ID = 2
QUERY_SAMPLE_INTERVAL = 100


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label at THRESHOLD and holdout flag."""
    scored = toxicity_model(spark, source).score(
        read_raw_table(spark, source, "documents")
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit a toxicity model on the source's labels, holding out a quarter for evaluation."""
    train_labels = read_raw_table(spark, source, "labels").filter(~_is_holdout())
    return fit_toxicity(read_raw_table(spark, source, "documents"), train_labels)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated ones."""
    annotated_docs = find_personal_data(read_raw_table(spark, source, "documents"))
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return annotated_docs.select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("personal_data")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    docs = read_raw_table(spark, source, "documents").select("doc_id", "text")
    deduplicated = apply_keep_bitmaps(docs, line_keep_bitmaps(docs))
    digest = sha2(sanitized_text(), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return near_duplicate_classes(read_raw_table(spark, source, "documents"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the fraction matched."""
    docs, benchmark = (
        read_raw_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_hash")


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's BASE_PHRASES positions, license labels and best match score.

    The score is 1 minus the edit distance divided by the phrase length, or 0 if no notice is found.
    """
    annotated_docs = find_license_notices(read_raw_table(spark, source, "documents"))
    base_hits = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    scores = transform("notices", lambda n: 1 - n["edits"] / length(n["phrase"]))

    def serialize_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return annotated_docs.select(
        "doc_id",
        "n_words",
        size(base_hits).cast("long").alias("n_base"),
        array_min(base_hits["word"]).alias("first_word"),
        array_max(base_hits["word"]).alias("last_word"),
        serialize_labels(base_hits).alias("base_labels"),
        serialize_labels(col("notices")).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip_digests(read_raw_table(spark, source, "documents"))


def round_trip_digests(docs: DataFrame, *extra_columns: str) -> DataFrame:
    tokenized = encode_and_decode(docs)
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten nearest neighbours of each query embedding, excluding itself.

    Queries are the embeddings whose id is a multiple of QUERY_SAMPLE_INTERVAL.
    """
    embeddings = read_raw_table(spark, source, "embeddings")
    return build_graph(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds CONTEXT_LENGTH."""
    return count_tokens(read_raw_table(spark, source, "documents")).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def token_file_contents(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    write_token_files(read_raw_table(spark, source, "documents"), folder, END_ID)
    stored_docs = read_documents(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
