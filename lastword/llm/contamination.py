"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even
if the document contains the item. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016),
items are therefore partitioned by size, and each partition has its own search parameters.
Documents are split into windows no wider than the partition's smallest item. A document is a
candidate for an item if any of its windows shares a MinHash value with the item.

Suppose an item has at least q shingles, and a fraction t of them occurs in the document. Its
minimum hash comes from one of those with probability t, and is then lower than the hashes of the
other w - 1 shingles in its window with probability at least q / (q + w - 1). This determines how
many hash functions a partition needs for a given false negative rate, regardless of document
length. Candidates are verified by counting shared shingles.

The implementation is pure Spark SQL. Windows and their signatures exist only inside one generated
loop that probes the item index; they are never materialized or shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    least,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from lastword.llm.frames import broadcast_if_small, store, sanitized_text
from lastword.operators.joins import lookup_join, union_all

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_WINDOW_SIZE = 16
# Items searched per document scan, limited so that their index is small enough to broadcast.
ITEMS_PER_SCAN = 50_000
# Shorter fragments may be common phrases, so they are not evidence of contamination.
FRAGMENT_WORDS = 13

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ContainmentSearch:
    """Parameters for the containment search.

    An item has leaked if a document contains at least a `containment` fraction of its distinct
    shingles. `miss_rate` bounds the false negative rate for a leak exactly at that threshold.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (0 < self.containment <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("containment and miss_rate must lie between 0 and 1")

    def hash_functions(self, min_shingles: Column, window_size: Column) -> Column:
        hit_probability = least(
            self.containment * min_shingles / (min_shingles + window_size - 1),
            lit(0.99),
        )
        return ceil(math.log(self.miss_rate) / log1p(-hit_probability)).cast("int")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The output columns are `doc_id`, `text_hash`, `item_id`, `item_shingles`, `shared_shingles` and
    the exact `containment`. Words are runs of letters and numbers, compared in lowercase.

    Texts are searched in full. Documents and items that are null, empty or shorter than a shingle
    never match. Duplicate rows count once. Rows with a duplicate or null ID are evaluated on their
    own text and distinguished by `text_hash`. Extra columns are ignored, and the result is empty
    if either input is empty.
    """
    texts = _with_row_key(docs).drop("row")
    items = _partitioned_items(benchmark, config)
    num_scans = items.count() // ITEMS_PER_SCAN + 1
    item_batches = (
        items.filter(pmod(xxhash64("item"), lit(num_scans)) == n)
        for n in range(num_scans)
    )
    candidates = union_all(
        _find_candidates(texts, batch, config) for batch in item_batches
    )
    return _verify_candidates(candidates, texts, items, config)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, leaving all columns unchanged."""
    contaminated_keys = store(
        find_leaks(docs, benchmark, config).select(*_ROW_KEY).distinct(), "leaky"
    )
    clean_docs = lookup_join(
        _with_row_key(docs),
        broadcast_if_small(contaminated_keys),
        _ROW_KEY,
        "anti",
        match_nulls=True,
    )
    return clean_docs.select("row.*")


def with_fragments(benchmark: DataFrame, min_words: int = FRAGMENT_WORDS) -> DataFrame:
    """Return the items (`item_id`, `text`) plus fragments that can survive line deduplication.

    The fragments are each line of an item, and its first and last lines combined. When an item is
    quoted inside other text, those two lines are not duplicates, so they remain after the lines
    between them are removed. Fragments keep their item's ID and need at least `min_words` words.
    Full items are included regardless of length.
    """
    items = benchmark.select("item_id", sanitized_text().alias("text"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    multiline_items = items.withColumn("lines", lines).filter(size("lines") > 1)
    first_and_last = concat_ws("\n", element_at("lines", 1), element_at("lines", -1))
    fragments = multiline_items.select(
        "item_id", explode(array_append("lines", first_and_last)).alias("text")
    )
    return items.union(
        fragments.filter(regexp_count("text", lit(WORD_PATTERN)) >= min_words)
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64(sanitized_text()).alias("text_hash"),
        "text",
    )


def _partitioned_items(benchmark: DataFrame, config: ContainmentSearch) -> DataFrame:
    """Return each item's distinct `shingles` and its partition's `window` size and `seeds` count.

    Each size partition covers the shingle counts from one power of two up to the next.
    """
    distinct_items = benchmark.select("item_id", "text").distinct()
    shingled = _explode_shingles(
        distinct_items.withColumn("text_hash", xxhash64("text")), config
    )
    items = shingled.groupBy("item_id", "text_hash").agg(
        collect_set("shingle").alias("shingles")
    )
    min_shingles = F.pow(2, length(F.bin(size("shingles"))) - 1)
    window_size = least(min_shingles, lit(MAX_WINDOW_SIZE)).cast("int")
    partitioned = items.select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        "shingles",
        window_size.alias("window"),
        config.hash_functions(min_shingles, window_size).alias("seeds"),
    )
    return store(partitioned, "benchmark-items")


def _find_candidates(
    texts: DataFrame, items: DataFrame, config: ContainmentSearch
) -> DataFrame:
    window_sizes, num_seeds = items.agg(collect_set("window"), F.max("seeds")).first()
    doc_signatures = _window_signatures(
        texts, sorted(window_sizes or [1]), num_seeds or 1, config
    )
    matches = doc_signatures.join(
        broadcast_if_small(_item_signatures(items, config)), "minimum"
    )
    return store(matches.select(*_ROW_KEY, "item").distinct(), "leak-candidates")


def _item_signatures(items: DataFrame, config: ContainmentSearch) -> DataFrame:
    words = split("shingle", " ")
    shingle_hash = xxhash64(*(xxhash64(words[n]) for n in range(config.shingle_words)))
    seeded_shingles = (
        items.withColumn("shingle", explode("shingles"))
        .select("item", "window", "seeds", shingle_hash.alias("shingle"))
        .withColumn("seed", explode(sequence(lit(1), "seeds")))
    )
    minhash = F.min(_rank(col("shingle"), xxhash64("seed"))).bitwiseXOR(col("window"))
    signatures = seeded_shingles.groupBy("item", "window", "seed").agg(
        minhash.alias("minimum")
    )
    return store(signatures.select("item", "minimum"), "item-signatures")


def _window_signatures(
    texts: DataFrame, window_sizes: list[int], num_seeds: int, config: ContainmentSearch
) -> DataFrame:
    """Compute the MinHash (`minimum`) per window size, window and seed, tagged with the size.

    Each intermediate row represents one window of the largest size, with a column per shingle.
    Higher-order array functions would be more concise, but Spark interprets them without codegen.
    """
    max_width = window_sizes[-1]
    k = config.shingle_words
    words = [col(f"word_{n}") for n in range(max_width + k - 1)]
    shingle_cols, rank_cols = (
        [f"{name}_{n}" for n in range(max_width)] for name in ("shingle", "rank")
    )
    minhashes = [
        least(rank_cols[start], *rank_cols[start : start + width]).bitwiseXOR(width)
        for width in window_sizes
        for start in range(0, max_width, width)
    ]
    shingle_hashes = [
        xxhash64(*words[n : n + k]).alias(name) for n, name in enumerate(shingle_cols)
    ]
    salts = array(*(xxhash64(lit(seed)) for seed in range(1, num_seeds + 1)))
    return (
        _explode_positions(texts, k, step=max_width)
        .select(
            *_ROW_KEY,
            *(xxhash64(_word_at(n)).alias(f"word_{n}") for n in range(len(words))),
        )
        .select(*_ROW_KEY, *shingle_hashes)
        .withColumn("salt", explode(salts))
        .withColumns(
            {r: _rank(col(s), col("salt")) for r, s in zip(rank_cols, shingle_cols)}
        )
        .select(*_ROW_KEY, explode(array(*minhashes)).alias("minimum"))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, config: ContainmentSearch
) -> DataFrame:
    items_with_counts = items.withColumn("item_shingles", size("shingles").cast("long"))
    benchmark_shingles = items_with_counts.selectExpr(
        "item", "item_id", "item_shingles", "explode(shingles) AS shingle"
    )
    benchmark_shingles = broadcast_if_small(benchmark_shingles, octet_length("shingle"))
    candidate_keys = broadcast_if_small(candidates.select(*_ROW_KEY))
    candidate_texts = lookup_join(
        texts, candidate_keys, _ROW_KEY, "semi", match_nulls=True
    )
    doc_shingles = (
        _explode_shingles(candidate_texts, config)
        .join(benchmark_shingles, "shingle", "semi")
        .distinct()
    )
    shared_shingles = lookup_join(
        candidates.join(benchmark_shingles, "item"),
        doc_shingles,
        [*_ROW_KEY, "shingle"],
        "semi",
        match_nulls=True,
    )
    return (
        shared_shingles.groupBy(*_ROW_KEY, "item", "item_id", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .filter(col("containment") >= config.containment)
        .drop("item")
    )


def _explode_shingles(df: DataFrame, config: ContainmentSearch) -> DataFrame:
    shingle = concat_ws(" ", *map(_word_at, range(config.shingle_words)))
    positions = _explode_positions(df, config.shingle_words, step=1)
    return positions.withColumn("shingle", shingle).drop("words", "position")


def _explode_positions(df: DataFrame, shingle_words: int, step: int) -> DataFrame:
    """Replace `text` with `words` and emit a row for every `step`th shingle start position."""
    tokenized = df.withColumn(
        "words", regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0)
    )
    last_start = size("words") - shingle_words
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(step)))
    return tokenized.drop("text").withColumn("position", explode(starts))


def _word_at(offset: int) -> Column:
    return get("words", col("position") + offset)


def _rank(shingle: Column, salt: Column) -> Column:
    return xxhash64(shingle.bitwiseXOR(salt))
