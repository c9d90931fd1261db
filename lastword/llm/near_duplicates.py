"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Texts with the same word sequence are deduplicated into a single node.
2. Nodes that share a sketch are candidates. Buckets with the same smallest document form a group,
   so that a set of duplicates is not compared again for each sketch that it shares.
3. First pass: each node is aligned within a small block of its primary group. A large group is
   partitioned into blocks in two different ways, which connects any number of near duplicates at
   linear cost.
4. Second pass, for groups that still contain several classes and spanned several blocks. In a large
   group, nodes are pruned if too many of their k-mers occur in no other class, which removes
   documents that only share a common passage. The rest are compared block by block, except that the
   largest class is not compared with itself.

No bucket is capped, no task holds more than two blocks, and tasks emit only edges that connect two
classes. The result is the same as aligning every candidate pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lastword.llm.alignment import find_spanning_edges
from lastword.llm.frames import (
    broadcast_if_small,
    store,
    sanitized_text,
    with_batch_columns,
)
from lastword.llm.link_classes import label_components
from lastword.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from lastword.llm.words import Words
from lastword.operators.joins import lookup_join, union_all

# Sizes of alignment blocks and k-mer partitions (PARCEL), measured in documents. Long documents
# count as one extra document per WORDS_PER_DOCUMENT words.
SMALL_BLOCK = 64
LARGE_BLOCK = 1024
PARCEL = 1024
WORDS_PER_DOCUMENT = 2048

_COPIES_AT_ONCE = 64
_MULTIPLE_CLASSES = -1
_KMER_LISTS = "sender long, kmer_list array<long>"
_ROW_KEY = ["doc_id", "text_hash"]


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `keep` for each row of `docs`.

    A class is a connected component of the document similarity graph. Its id is its smallest
    `doc_id`, and `keep` marks one row with that id. Words are runs of letters and numbers, compared
    in lower case, and texts are compared in full regardless of length.

    A text without words is a duplicate only of an identical text, and null is treated as empty.
    Repeated rows are ordinary duplicates; rows that share an id are each classified by their own
    text. Null ids sort last, and remaining ties are broken by the smaller text hash. Other columns
    are ignored, and empty input gives empty output.
    """
    rows, nodes = _cluster_documents(docs, method)
    representatives = _first_row_per_key(nodes, "component").selectExpr(
        "component", "doc_id AS class_id", "node AS leader"
    )
    classes = lookup_join(
        nodes.select("digest", "component"), representatives, ["component"], "inner"
    )
    members = lookup_join(
        rows.select("node", "doc_id", "digest"), classes, ["digest"], "inner"
    )
    return members.selectExpr("doc_id", "class_id", "node = leader AS keep")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the one row per class that `near_duplicate_classes` keeps, with columns unchanged."""
    _, nodes = _cluster_documents(docs, method)
    return _join_documents(
        docs, store(_first_row_per_key(nodes, "component"), "leaders")
    ).select("row.*")


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their `digest`, and one node per digest with its `component`."""
    rows = _compute_sketches(docs, method)
    distinct_rows = rows.groupBy("digest", *_ROW_KEY).agg(
        F.min("node").alias("node"), count("*").alias("repeats")
    )
    nodes = store(_first_row_per_key(distinct_rows, "digest"), "distinct-texts")
    members = _group_members(
        rows.join(broadcast_if_small(nodes.select("node")), "node", "semi")
    )
    block_assignments = _assign_first_pass_blocks(members)
    words = _with_word_hashes(
        docs, store(nodes.drop("digest").join(block_assignments, "node"), "candidates")
    )
    blocks = words.selectExpr(
        "explode(blocks) AS block", "node", "node AS component", "words"
    )
    edges = _links_within(blocks, method)
    components = label_components(edges)
    unresolved = _find_unresolved_members(
        _with_component(
            members.join(words.select("node", "blocks"), "node"), components
        )
    )
    if not unresolved.isEmpty():
        blocks = _assign_second_pass_blocks(
            _prune_unmatchable_nodes(unresolved, words, method), words
        )
        components = label_components(edges.union(_links_within(blocks, method)))
    return rows, store(_with_component(nodes, components), "classified")


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        texts = batch.to_pylist()
        word_hashes = _word_hashes(texts)
        contents = (
            words if len(words) else text.encode()
            for text, words in zip(texts, word_hashes)
        )
        sketches = [
            method.sketch(words) if len(words) else None for words in word_hashes
        ]
        columns = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
            "n_words": pa.array(map(len, word_hashes), pa.int64()),
            "sketches": pa.array(sketches, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    texts = docs.select(
        monotonically_increasing_id().alias("node"),
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
    ).withColumn("text_hash", xxhash64("text"))
    schema = "digest binary, n_words long, sketches array<long>"
    return store(
        with_batch_columns(texts, sketch_batch, schema, col("text")).drop("text"),
        "sketches",
    )


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    words = Words.of(texts)
    return np.split(words.hashes(), words.bounds[1:])[:-1]


def _first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("last"), *_ROW_KEY, "node", "repeats")
    return (
        df.groupBy(key)
        .agg(F.min(sort_key).alias("first"))
        .select(key, "first.*")
        .drop("last")
    )


def _group_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and group, with its block `weight` and count of `sketches` there."""
    entries = nodes.select(
        "node",
        "n_words",
        coalesce("doc_id", "text_hash").alias("rank"),
        explode("sketches").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("rank").alias("group"), count("*").alias("size")
    )
    shared_buckets = store(buckets.filter("size > 1").drop("size"), "shared-buckets")
    members = lookup_join(
        entries, broadcast_if_small(shared_buckets), ["bucket"], "inner"
    )
    weight = 1 + F.max("n_words") / WORDS_PER_DOCUMENT
    per_group = members.groupBy("node", "group")
    return store(
        per_group.agg(weight.alias("weight"), count("*").alias("sketches")), "groups"
    )


def _assign_first_pass_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to one or two `blocks` in the group that holds most of its sketches."""
    primary_group = min_by("group", struct(-col("sketches"), "group"))
    assignments = members.groupBy("node").agg(
        primary_group.alias("group"), F.max("weight").alias("weight")
    )
    block_counts = assignments.groupBy("group").agg(
        ceil(F.sum("weight") / SMALL_BLOCK).alias("n_blocks")
    )
    n_blocks = col("n_blocks")
    block_a, block_b = (
        xxhash64("group", lit(seed), _hash_bucket(n_blocks, seed)) for seed in (0, 1)
    )
    blocks = when(n_blocks == 1, array(block_a)).otherwise(array(block_a, block_b))
    return lookup_join(assignments, block_counts, ["group"], "inner").select(
        "node", blocks.alias("blocks")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of groups that span several classes and several first-pass blocks."""
    block = col("blocks")[0]
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min(block) != F.max(block)
    )
    groups = members.groupBy("group").agg(
        is_unresolved.alias("mixed"), _is_large_group().alias("large")
    )
    unresolved = lookup_join(members, groups.filter("mixed"), ["group"], "inner")
    return store(
        unresolved.select("group", "large", "node", "weight", "component"), "unsettled"
    )


def _prune_unmatchable_nodes(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Drop nodes from large groups if they cannot be similar to any node of another class.

    A match requires nearly all of a node's k-mers to be shared, so this checks whether that many
    occur in any other class at all. Each partition of nodes deduplicates its k-mers and shuffles
    them as packed lists to shards chosen by hash. The shards return the k-mers that occur in
    several classes.
    """
    large_group_nodes = store(
        members.filter("large").select("node", "component", "weight").distinct(),
        "crowd",
    )
    n_partitions = large_group_nodes.agg(ceil(F.sum("weight") / PARCEL)).first()[0]
    if not n_partitions:
        return members
    partitions = words.select("node", "words").join(
        broadcast_if_small(large_group_nodes), "node"
    )
    partitions = partitions.withColumn(
        "parcel", _hash_bucket(lit(n_partitions))
    ).groupBy("parcel")

    def extract_kmers(partition: pa.Table) -> list[np.ndarray]:
        return [
            hash_kmer_occurrences(method.kmers(hashes)).view(np.int64)
            for hashes in _unpack_word_hashes(partition["words"])
        ]

    def shard_kmers(partition: pa.Table) -> pa.Table:
        node_kmers = extract_kmers(partition)
        classes = np.repeat(
            partition["component"].to_numpy(), list(map(len, node_kmers))
        )
        kmers, kmer_classes = _map_kmers_to_classes(np.concatenate(node_kmers), classes)
        partition_ids = np.full(len(kmers), partition["parcel"][0].as_py())
        entries = pa.table(
            {
                "shard": kmers % n_partitions,
                "sender": partition_ids,
                "kmer": kmers,
                "by": kmer_classes,
            }
        )
        return entries.group_by(["shard", "sender"]).aggregate(
            [("kmer", "list"), ("by", "list")]
        )

    def find_shared_kmers(shard: pa.Table) -> pa.Table:
        all_kmers, classes = (
            pc.list_flatten(shard[c]).to_numpy() for c in ("kmer_list", "by_list")
        )
        kmers, kmer_classes = _map_kmers_to_classes(all_kmers, classes)
        partition_ids = np.repeat(
            shard["sender"], pc.list_value_length(shard["kmer_list"])
        )
        is_shared = kmer_classes[kmers.searchsorted(all_kmers)] == _MULTIPLE_CLASSES
        shared = pa.table({"sender": partition_ids, "kmer": all_kmers}).filter(
            is_shared
        )
        return shared.group_by("sender").aggregate([("kmer", "list")])

    def filter_matchable_nodes(partition: pa.Table, shared_kmers: pa.Table) -> pa.Table:
        node_kmers = extract_kmers(partition)
        shared = pc.list_flatten(shared_kmers["kmer_list"]).to_numpy()
        lengths = np.array(list(map(len, node_kmers)))
        is_shared = np.isin(np.concatenate(node_kmers), shared)
        shared_counts = np.add.reduceat(
            is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        return partition.select(["node"]).filter(
            shared_counts + 1e-6 >= method.similarity * lengths
        )

    sharded_kmers = partitions.applyInArrow(
        shard_kmers, f"shard long, {_KMER_LISTS}, by_list array<long>"
    )
    shared_kmers = sharded_kmers.groupBy("shard").applyInArrow(
        find_shared_kmers, _KMER_LISTS
    )
    matchable_nodes = partitions.cogroup(shared_kmers.groupBy("sender")).applyInArrow(
        filter_matchable_nodes, "node long"
    )
    matchable_members = members.filter("large").join(matchable_nodes, "node", "semi")
    return store(
        union_all([members.filter("NOT large"), matchable_members]), "contenders"
    )


def _map_kmers_to_classes(
    kmers: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct k-mers and the class of each, or _MULTIPLE_CLASSES if shared."""
    distinct_kmers, first_indices, inverse = np.unique(
        kmers, return_index=True, return_inverse=True
    )
    kmer_classes = classes[first_indices]
    kmer_classes[inverse[classes != kmer_classes[inverse]]] = _MULTIPLE_CLASSES
    return distinct_kmers, kmer_classes


def _assign_second_pass_blocks(members: DataFrame, words: DataFrame) -> DataFrame:
    """Replicate nodes into blocks so each is compared with all group members from other classes.

    The largest class of a large group gets its own partitions, numbered after those of the other
    nodes. A block is then any pair of partitions, unless both belong to that class. Small partitions
    improve parallelism and large ones reduce replication, so partition size grows with the number
    of other nodes.
    """
    classes = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    largest_weight = when(_is_large_group(), F.max("weight")).otherwise(0)
    remaining_weight = F.sum("weight") - largest_weight
    partition_size = least(
        greatest(ceil(remaining_weight / 4), lit(SMALL_BLOCK)), lit(LARGE_BLOCK)
    )
    groups = classes.groupBy("group").agg(
        count("*").alias("classes"),
        when(
            _is_large_group(), F.max(struct("weight", "component"))["component"]
        ).alias("largest"),
        ceil(largest_weight / partition_size).alias("own_parts"),
        ceil(remaining_weight / partition_size).alias("mixed_parts"),
    )
    in_largest = col("component").eqNullSafe(col("largest"))
    n_mixed = col("mixed_parts")
    n_dedicated = col("own_parts")
    partition = when(in_largest, n_mixed + _hash_bucket(n_dedicated)).otherwise(
        _hash_bucket(n_mixed)
    )
    last_partition = when(in_largest, n_mixed).otherwise(n_mixed + n_dedicated) - 1
    # Explode in two stages, so that a node paired with many partitions is replicated across tasks.
    partition_ranges = lookup_join(
        members, groups.filter("classes > 1"), ["group"], "inner"
    ).select(
        "node",
        "component",
        "group",
        partition.alias("part"),
        last_partition.alias("last"),
        explode(sequence(lit(0), last_partition, lit(_COPIES_AT_ONCE))).alias("first"),
    )
    partition_ranges = words.select("node", "words").join(
        broadcast_if_small(store(partition_ranges, "tours")), "node"
    )
    paired_partitions = sequence(
        "first", least("last", col("first") + _COPIES_AT_ONCE - 1)
    )
    block = xxhash64("group", least("part", "partner"), greatest("part", "partner"))
    replicas = partition_ranges.repartition("node", "group", "first").withColumn(
        "partner", explode(paired_partitions)
    )
    return replicas.select(block.alias("block"), "node", "component", "words")


def _is_large_group() -> Column:
    """Return whether a group is too large for a single second-pass block."""
    return F.sum("weight") > 2 * SMALL_BLOCK


def _hash_bucket(n_buckets: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "node"), n_buckets)


def _links_within(blocks: DataFrame, method: OrderMinHash) -> DataFrame:
    def align_block(block: pa.Table) -> pa.Table:
        pairs = find_spanning_edges(
            _unpack_word_hashes(block["words"]), block["component"].to_numpy(), method
        )
        endpoints = block["node"].to_numpy()[
            np.array(list(pairs), np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return store(
        blocks.groupBy("block").applyInArrow(align_block, "a long, b long"), "links"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _with_word_hashes(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates with `words` as 32-bit hashes, which are smaller than the texts."""

    def pack_word_hashes(batch: pa.Array) -> pa.StructArray:
        packed = [
            words.astype("<u4").tobytes() for words in _word_hashes(batch.to_pylist())
        ]
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary())], ["words"])

    texts = _join_documents(docs, candidates, 8 * size("blocks")).select(
        "node", "blocks", "row.text"
    )
    packed = with_batch_columns(
        texts, pack_word_hashes, "words binary", sanitized_text()
    )
    return store(packed.drop("text"), "words")


def _unpack_word_hashes(words: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, "<u4") for packed in words.to_pylist()]


def _join_documents(
    docs: DataFrame, nodes: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Join each node to its document as the struct `row`, deduplicating repeated rows."""
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )

    def join_nodes(node_subset: DataFrame) -> DataFrame:
        hinted = broadcast_if_small(node_subset, payload_bytes)
        return lookup_join(keyed_docs, hinted, _ROW_KEY, "inner", match_nulls=True)

    repeated = nodes.filter("repeats > 1")
    if repeated.isEmpty():
        return join_nodes(nodes)
    return join_nodes(nodes.filter("repeats = 1")).union(
        join_nodes(repeated).dropDuplicates(["node"])
    )
