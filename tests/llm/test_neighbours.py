import numpy as np
import pyarrow as pa
import pytest

from lastword.llm import neighbours
from lastword.llm.neighbours import build_graph
from lastword.llm.queries import nearest_embeddings
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns


def create_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def validate_and_compute_recall(rows, vectors, queries):
    """Return recall@10, asserting that scores are exact and ranks are in order."""
    hits = 0
    for query_id, query in queries.items():
        distances = np.linalg.norm(vectors.astype(float) - query, axis=1)
        expected_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        results = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in results] == list(range(1, 11))
        assert results == sorted(results, key=lambda row: (row.score, row.vec_id))
        actual_ids = [row.vec_id for row in results]
        assert [row.score for row in results] == pytest.approx(
            distances[actual_ids], rel=1e-12
        )
        hits += len({*actual_ids} & {*expected_ids})
    return hits / (10 * len(queries))


def test_recall_on_noise_with_dense_cluster_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEED_GROUP", 20)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 500_000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1:1500:3] = vectors[1] + 0.01 * vectors[1:1500:3]
    graph = build_graph(
        create_embeddings_df(spark, list(enumerate(vectors))), degree=16
    )
    assert (graph.members.count(), graph.nodes.count()) == (4500, 3001)
    indexed_queries = {n: vectors[n] for n in range(0, 4500, 20)}
    unseen_queries = dict(
        enumerate(rng.normal(size=(40, 24)).astype(np.float32), 10_000)
    )
    rows = graph.search(
        create_embeddings_df(spark, [*indexed_queries.items(), *unseen_queries.items()])
    ).collect()
    assert (
        validate_and_compute_recall(rows, vectors, indexed_queries) >= 0.95
        and validate_and_compute_recall(rows, vectors, unseen_queries) >= 0.9
    )


def test_search_widens_narrow_beam(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(2000, 32)).astype(np.float32)
    embeddings = create_embeddings_df(spark, list(enumerate(vectors)))
    rows = (
        build_graph(embeddings, degree=10)
        .search(embeddings.filter("vec_id % 4 = 0"), beam=11)
        .collect()
    )
    assert (
        validate_and_compute_recall(
            rows, vectors, {n: vectors[n] for n in range(0, 2000, 4)}
        )
        >= 0.9
    )
    assert "comparing all" not in caplog.text


def test_finds_neighbours_in_disconnected_components(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRY_POINTS", 1)
    monkeypatch.setattr(neighbours, "TILE", 7, raising=False)
    rng = np.random.default_rng(2)
    centroids = np.tile(100 * rng.normal(size=(5, 8)), (23, 1))
    points = (centroids + rng.normal(size=centroids.shape)).astype(np.float32)
    vectors = points[:100]
    queries = dict(enumerate(points[100:], 1000))
    graph = build_graph(
        create_embeddings_df(spark, list(enumerate(vectors))), degree=16
    )
    rows = graph.search(create_embeddings_df(spark, list(queries.items()))).collect()
    assert validate_and_compute_recall(rows, vectors, queries) == 1


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [9.0, 9.0]), (None, [1.0, 0.0])]
    rows += [(2, [1.0, 0.0]), (4, [1.0, 2.0]), (3, [1.0, -2.0]), (5, [2.0**100, 0.0])]
    embeddings = add_conflicting_columns(
        create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result = build_graph(embeddings).search(
        embeddings.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_rows_equal(
        result, [(1, 1, 2, 0.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0), (1, 4, 5, 2.0**100)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings = create_embeddings_df(spark, rows)
    assert build_graph(embeddings).search(embeddings).collect() == []


def test_report_returns_neighbours_for_every_hundredth_row(spark, small_source):
    source_rows = sorted(
        spark.read.parquet(f"{small_source}/embeddings.parquet").collect()
    )
    vectors = np.array([row.embedding for row in source_rows])
    result = nearest_embeddings(spark, small_source)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    queries = {n: vectors[n] for n in range(0, len(vectors), 100)}
    assert validate_and_compute_recall(result.collect(), vectors, queries) >= 0.9
