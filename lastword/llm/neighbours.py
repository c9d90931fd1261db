"""Approximate nearest neighbours using an NN-descent graph and greedy beam search.

NN-descent (Dong, Charikar and Li, WWW 2011) starts from arbitrary neighbours and refines them on
the principle that a neighbour's neighbour is likely to be near. Each iteration self-joins the graph:
the nodes in each neighbourhood are compared and become candidates for each other's lists.

Neighbourhoods and queries are processed in blocks of bounded size. A block receives each vector it
needs once, so neither the graph nor the vectors are ever broadcast or collected. Equal vectors are
deduplicated into one node and only a node's nearest reverse neighbours are used, so hot vectors and
hubs cause no skew. Every iteration is written to the shared scratch directory.

The required beam width grows with the graph and depends on the vectors. Each search therefore
measures its recall against exact results for a sample of its queries, and widens the beam until it
reaches the target.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_repeat,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lastword.llm.frames import prepare_workers, store
from lastword.llm.neighbour_lists import (
    merge_candidates,
    brute_force_knn,
    local_join,
    generate_initial_candidates,
    update_beams,
)
from lastword.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Memory budget per block, and the overhead per requested node excluding its vector.
BLOCK_BYTES = 96 << 20
REQUEST_BYTES = 64
SEED_GROUP = 256
ENTRY_POINTS = 32
# Number of queries sampled to measure recall. At 0.95 recall the standard error is at most 0.014.
PROBES = 256
# Approximate number of queries, and of nodes, in each tile of an exact scan.
TILE = 2048

_CANDIDATE_SCHEMA = (
    "node long, neighbours array<long>, distances array<double>, fresh array<boolean>"
)
_LIST_COLUMNS = ["node", "vector", "neighbours", "distances", "fresh"]


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over all valid rows.

    `nodes` has `size` rows, one per distinct vector: `node`, `vector`, and `links` to nearby nodes.
    `members` maps each `vec_id` to its `node`.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    degree: int

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = 320, recall: float = 0.95
    ) -> DataFrame:
        """Find the `k` nearest rows for each query (`vec_id`, `embedding`), excluding its own row.

        A query starts from the node with the same vector, if there is one, and from ENTRY_POINTS
        fixed nodes. It keeps the `beam` nearest nodes seen and follows their edges until the beam
        stops changing. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean
        distance in double precision. Ties are broken by the smaller `vec_id`. Queries are filtered
        like the input of `build_graph`, so an invalid query has no result.

        `beam` is only the initial width. It is doubled for all queries until a hash-based sample of
        PROBES queries reaches the target `recall`. If doubling does not improve recall, for example
        because the true neighbours are unreachable, the search falls back to a brute-force scan.
        """
        if not 0 <= recall <= 1:
            raise ValueError("recall must lie between 0 and 1")
        beam = max(beam, k + 1)
        valid_queries = store(
            _select_valid_vectors(queries).filter(F.size("vector") == self.dimensions),
            "queries",
        )
        fresh = n_queries = valid_queries.count()
        sample = store(
            valid_queries.orderBy(F.hash("vec_id"), "vec_id").limit(PROBES), "probes"
        )
        sample_ids = broadcast(sample.selectExpr("vec_id AS node"))
        ground_truth = _collect_pairs(self._scan(sample, PROBES, k))
        beams = self._first_candidates(valid_queries)
        previous_hits = -1
        while True:
            beams = self._walk(beams, n_queries, fresh, beam)
            hits = len(
                ground_truth
                & _collect_pairs(
                    self._nearest_rows(beams.join(sample_ids, "node", "semi"), k)
                )
            )
            log.info(
                "a beam of %d found %d of %d true neighbours",
                beam,
                hits,
                len(ground_truth),
            )
            if hits >= recall * len(ground_truth):
                return self._nearest_rows(beams, k)
            if hits <= previous_hits:
                log.warning(
                    "a wider beam finds no more; comparing all queries with all nodes"
                )
                return self._scan(valid_queries, n_queries, k)
            # Nodes pruned from the narrower beam may fit now, so traverse all edges again.
            beams = beams.withColumn(
                "fresh", array_repeat(lit(True), F.size("neighbours"))
            )
            beams = beams.join(self._next_candidates(beams), "node", "left")
            previous_hits = hits
            fresh = n_queries * beam
            beam = 2 * beam

    def _first_candidates(self, queries: DataFrame) -> DataFrame:
        start_nodes = self.nodes.select(
            "vector", array_prepend("links", col("node")).alias("home")
        )
        entry_points = (
            self.nodes.select("node").orderBy(xxhash64("node")).limit(ENTRY_POINTS)
        )
        entry_point_ids = lit([row.node for row in entry_points.collect()]).cast(
            "array<long>"
        )
        candidates = array_union(coalesce("home", array()), entry_point_ids)
        beams = lookup_join(_init_neighbour_lists(queries), start_nodes, ["vector"])
        return beams.withColumn("candidates", candidates).drop("home")

    def _walk(
        self, beams: DataFrame, n_queries: int, fresh: int, beam: int
    ) -> DataFrame:
        """Run beam search from the current candidates until no beam gains a new entry.

        `fresh` is the number of entries that the current candidates were expanded from.
        """
        while True:
            requests = n_queries * beam + fresh * 2 * self.degree
            n_blocks = _choose_block_count(
                beams.sparkSession, requests, self.size, self.dimensions
            )
            beams = beams.withColumn("radius", _radius(beam))
            schema = beams.select(*_LIST_COLUMNS).schema.toNullable()
            vectors = self.nodes.select("node", "vector")
            updated = _apply_in_blocks(
                beams, vectors, n_blocks, lambda a, b: update_beams(a, b, beam), schema
            )
            beams = store(updated, "beams")
            if not (fresh := _count_fresh_entries(beams)):
                return beams
            beams = beams.join(self._next_candidates(beams), "node", "left")

    def _scan(self, queries: DataFrame, n_queries: int, k: int) -> DataFrame:
        """Compute exact results by comparing each block of queries with each block of nodes."""
        n_query_blocks = n_queries // TILE + 1
        n_node_blocks = self.size // TILE + 1
        query_blocks = _with_block(
            queries.selectExpr("vec_id AS node", "vector"), n_query_blocks
        )
        node_blocks = _with_block(self.nodes.select("node", "vector"), n_node_blocks)
        replicated_queries = query_blocks.selectExpr(
            "*", f"explode(sequence(0L, {n_node_blocks - 1})) AS other"
        )
        replicated_nodes = node_blocks.selectExpr(
            "*", f"explode(sequence(0L, {n_query_blocks - 1})) AS other"
        )
        tiles = replicated_queries.groupBy("block", "other").cogroup(
            replicated_nodes.groupBy("other", "block")
        )
        lists = tiles.applyInArrow(
            lambda a, b: brute_force_knn(a, b, k + 1), _CANDIDATE_SCHEMA
        )
        return self._nearest_rows(lists, k)

    def _next_candidates(self, beams: DataFrame) -> DataFrame:
        entries = beams.select("node", inline(arrays_zip("neighbours", "fresh")))
        adjacency = self.nodes.selectExpr("node AS neighbours", "links")
        frontier = lookup_join(
            entries.filter("fresh"), adjacency, ["neighbours"], "inner"
        )
        candidates = array_distinct(flatten(collect_list("links")))
        return frontier.groupBy("node").agg(candidates.alias("candidates"))

    def _nearest_rows(self, beams: DataFrame, k: int) -> DataFrame:
        """Return the `k` nearest rows per query.

        This needs k + 1 nodes and k + 1 rows per node, since the query's own row is excluded.
        """
        nearest = inline(F.slice(arrays_zip("neighbours", "distances"), 1, k + 1))
        neighbours = beams.select("node", nearest).toDF("query_id", "node", "distance")
        neighbours = _top_n_per_group(
            neighbours, k + 1, "query_id", "distance", "node"
        ).drop("rank")
        members = _top_n_per_group(self.members, k + 1, "node", "vec_id").drop("rank")
        rows = lookup_join(neighbours, members, ["node"], "inner").filter(
            "vec_id != query_id"
        )
        rows = rows.withColumn("score", sqrt("distance"))
        ranked = _top_n_per_group(rows, k, "query_id", "score", "vec_id")
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_graph(
    embeddings: DataFrame, degree: int = 32, convergence_threshold: float = 0.05
) -> NeighbourGraph:
    """Build a graph linking each distinct `embedding` to roughly its `degree` nearest neighbours.

    NN-descent stops once the fraction of entries updated in an iteration is at most
    `convergence_threshold`.

    A row is dropped if its `vec_id` is null, or its vector is null, empty or zero, has a null or
    non-finite component, or is not of the most common length. Rows are deduplicated by id, keeping
    the smallest vector. Other columns are ignored. If no row is valid, the graph is empty and
    searches return no results.
    """
    prepare_workers(embeddings.sparkSession)
    rows = store(_select_valid_vectors(embeddings), "vectors")
    dimensions = rows.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 0
    rows = rows.filter(F.size("vector") == dimensions)
    distinct_vectors = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    graph = store(_init_neighbour_lists(distinct_vectors), "nodes")
    members = lookup_join(
        rows, graph.select("vector", "node"), ["vector"], "inner"
    ).drop("vector")
    size = graph.count()
    n_blocks = _choose_block_count(
        graph.sparkSession, size * 2 * degree, size, dimensions
    )
    graph = _update_graph(
        graph, _initial_candidates(graph, size, degree), n_blocks, degree
    )
    while _count_fresh_entries(graph) > convergence_threshold * size * degree:
        node_lookup = graph.select("node", "vector", _radius(degree).alias("radius"))
        neighbourhoods = _build_neighbourhoods(graph, degree)
        candidates = _apply_in_blocks(
            neighbourhoods,
            node_lookup,
            n_blocks,
            lambda a, b: local_join(a, b, degree),
            _CANDIDATE_SCHEMA,
        )
        graph = _update_graph(graph, candidates, n_blocks, degree)
    links = array_distinct(flatten(collect_list("candidates"))).alias("links")
    adjacency = _build_neighbourhoods(graph, degree).groupBy("node").agg(links)
    nodes = store(
        graph.select("node", "vector").join(adjacency, "node", "left"), "graph"
    )
    return NeighbourGraph(nodes, members, size, dimensions, degree)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_rows = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _collect_pairs(results: DataFrame) -> set[tuple[int, int]]:
    return set(map(tuple, results.select("query_id", "vec_id").collect()))


def _init_neighbour_lists(df: DataFrame) -> DataFrame:
    list_fields = StructType.fromDDL(_CANDIDATE_SCHEMA).fields[1:]
    empty_lists = [
        array().cast(field.dataType).alias(field.name) for field in list_fields
    ]
    return df.select(col("vec_id").alias("node"), "vector", *empty_lists)


def _initial_candidates(graph: DataFrame, size: int, degree: int) -> DataFrame:
    """Generate initial candidates from two random groups per node, so that the groups overlap."""
    n_groups = size // SEED_GROUP + 1
    groups = [
        2 * pmod(xxhash64(lit(seed), "node"), lit(n_groups)) + seed for seed in (0, 1)
    ]
    assignments = graph.select("node", "vector", explode(array(*groups)).alias("group"))
    return assignments.groupBy("group").applyInArrow(
        lambda group: generate_initial_candidates(group, degree), _CANDIDATE_SCHEMA
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return one row of forward neighbours and one of nearest reverse neighbours per node."""
    entries = inline(arrays_zip("neighbours", "distances", "fresh"))
    reverse_edges = graph.select("node", entries).toDF(
        "admirer", "node", "distance", "fresh"
    )
    reverse_neighbours = (
        _top_n_per_group(reverse_edges, degree, "node", "distance", "admirer")
        .groupBy("node")
        .agg(collect_list(struct("admirer", "fresh")).alias("list"))
        .selectExpr("node", "list.admirer AS candidates", "list.fresh")
    )
    forward_neighbours = graph.filter(F.size("neighbours") > 0).select(
        "node", "neighbours", "fresh"
    )
    return store(reverse_neighbours, "admirers").union(forward_neighbours)


def _apply_in_blocks(
    lists: DataFrame,
    nodes: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each block of `lists` and the `nodes` rows that its `candidates` reference."""
    lists = _with_block(lists, n_blocks)
    requests = lists.select(
        col("block").alias("asker"), explode("candidates").alias("node")
    )
    requested_nodes = lookup_join(requests.distinct(), nodes, ["node"], "inner")
    return (
        lists.groupBy("block")
        .cogroup(requested_nodes.groupBy("asker"))
        .applyInArrow(func, schema)
    )


def _update_graph(
    graph: DataFrame, candidates: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    lists, candidates = (
        _with_block(df, n_blocks).groupBy("block") for df in (graph, candidates)
    )
    merged = lists.cogroup(candidates).applyInArrow(
        lambda existing, incoming: merge_candidates(existing, incoming, degree),
        graph.schema,
    )
    return store(merged, "neighbour-lists")


def _choose_block_count(
    spark: SparkSession, requests: int, size: int, dimensions: int
) -> int:
    """Choose a block count that bounds memory per block and uses all cores given enough work.

    A block receives each vector at most once, so vectors are left out of the memory budget when
    their total size is small.
    """
    vector_bytes = 4 * dimensions if 4 * dimensions * size > BLOCK_BYTES / 2 else 0
    min_blocks = requests * (REQUEST_BYTES + vector_bytes) // BLOCK_BYTES + 1
    max_useful_blocks = 32 * requests * REQUEST_BYTES // BLOCK_BYTES
    return max(
        min_blocks, min(2 * spark.sparkContext.defaultParallelism, max_useful_blocks)
    )


def _with_block(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64("node"), lit(n_blocks)))


def _radius(size: int) -> Column:
    """Return the distance of the last entry of a full list, or infinity if the list is not full."""
    return coalesce(get("distances", size - 1), lit(float("inf")))


def _count_fresh_entries(lists: DataFrame) -> int:
    return lists.agg(F.sum(F.size(array_remove("fresh", False)))).first()[0] or 0


def _top_n_per_group(df: DataFrame, n: int, group: str, *order_by: str) -> DataFrame:
    """Return the first `n` rows per group with their `rank`.

    Spark also applies this limit before the shuffle, so a hot key does not cause skew.
    """
    rank = row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
