import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lastword.llm import frames, link_classes, near_duplicates
from lastword.llm.alignment import banded_edit_distance, within_edit_distance
from lastword.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lastword.llm.order_minhash import OrderMinHash
from lastword.llm.words import Words
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edit_distance,
    preserves_conflicting_columns,
    generate_words,
    deterministic_settings,
    table,
    add_conflicting_columns,
)

sequence_strategy = st.lists(st.integers(0, 3), min_size=1, max_size=90)


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(
            0, 1
        )
    return words


def brute_force_clusters(rows):
    """Cluster documents by all-pairs edit distance, labelling each cluster with its minimum ID."""
    kmers = {
        doc_id: list(zip(*(text.split()[n:] for n in range(5))))
        for doc_id, text in rows
    }
    clusters = {doc_id: doc_id for doc_id in kmers}
    for left_id, right_id in combinations(kmers, 2):
        a, b = kmers[left_id], kmers[right_id]
        max_distance = max(len(a), len(b)) // 5
        if clusters[left_id] != clusters[right_id] and len({*a} - {*b}) <= max_distance:
            if edit_distance(a, b) <= max_distance:
                merged = {clusters[left_id], clusters[right_id]}
                clusters = {
                    n: min(merged) if c in merged else c for n, c in clusters.items()
                }
    return [(doc_id, min_id, doc_id == min_id) for doc_id, min_id in clusters.items()]


@deterministic_settings
@given(sequence_strategy, sequence_strategy, st.integers(0, 5))
def test_banded_edit_distance_matches_reference(left, right, band_radius):
    shorter, longer = sorted([left, right], key=len)
    distance = edit_distance(longer, shorter)
    assert banded_edit_distance(longer, shorter, band_radius) >= distance
    assert banded_edit_distance(longer, shorter, distance // 2) == distance
    assert within_edit_distance(np.array(longer), np.array(shorter), distance)
    assert not within_edit_distance(np.array(longer), np.array(shorter), distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    def sketch(words):
        return OrderMinHash(sketches=400).sketch(Words.of([" ".join(words)]).hashes())

    words = generate_words(1, 600)
    assert (sketch(words) == sketch([word.upper() + "," for word in words])).all()
    assert (sketch(words) == sketch(apply_random_edits(words, 1, 3))).mean() > 0.8
    assert (sketch(words) == sketch(words[300:] + words[:300])).mean() < 0.35
    assert (sketch(words) == sketch(words * 2)).mean() < 0.2


@pytest.fixture(scope="module")
def families():
    """Return test documents and their expected clusters.

    Covers near-threshold groups, a transitive chain, reordered texts and a widely shared passage.
    """
    texts = [
        apply_random_edits(generate_words(n % 8, 100), n, n // 8) for n in range(96)
    ]
    texts += [
        generate_words(50, 300)[start : start + 100] for start in range(0, 150, 9)
    ]
    texts += [
        generate_words(60, 100),
        generate_words(60, 100)[50:] + generate_words(60, 100)[:50],
    ]
    texts += [
        generate_words(70, 60) + generate_words(100 + n, 8 + n // 2) for n in range(60)
    ]
    texts += [apply_random_edits(generate_words(80, 200), n, 1) for n in range(150)] + [
        generate_words(90, 40)
    ] * 100
    ids = random.Random(0).sample(range(1000), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]
    return rows, brute_force_clusters(rows)


def test_clusters_match_brute_force(spark, families):
    rows, expected = families
    assert_rows_equal(near_duplicate_classes(table(spark, rows)), expected)


def test_large_input_plans_produce_same_clusters(spark, families, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "LARGE_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "_COPIES_AT_ONCE", 4)
    monkeypatch.setattr(near_duplicates, "PARCEL", 40)
    monkeypatch.setattr(link_classes, "LINKS_PER_TASK", 0)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rows, expected = families
    assert_rows_equal(
        near_duplicate_classes(table(spark, rows).repartition(5)), expected
    )


def test_small_graph_is_not_coalesced_to_single_partition(spark, monkeypatch):
    plans = []

    def record_plan_and_store(df, label):
        plans.append(physical_plan(df))
        return frames.store(df, label)

    monkeypatch.setattr(link_classes, "store", record_plan_and_store)
    monkeypatch.setattr(
        "lastword.operators.components.materialize", record_plan_and_store
    )
    edges = spark.range(60, numPartitions=4).selectExpr("id AS a", "id + 3 AS b")
    labels = link_classes.label_components(edges).collect()
    assert sorted(row.node for row in labels) == list(range(63))
    assert len({row.component for row in labels}) == 3
    assert all(row.node % 3 == row.component % 3 for row in labels)
    assert "Coalesce 1" not in "".join(plans)


def test_documents_that_only_share_a_passage_are_not_paired(spark, monkeypatch):
    block_row_counts = []
    original_links_within = near_duplicates._links_within

    def links_within_spy(blocks, method):
        block_row_counts.append(blocks.count())
        return original_links_within(blocks, method)

    monkeypatch.setattr(near_duplicates, "_links_within", links_within_spy)
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK", 5)
    rows = [
        (n, " ".join(generate_words(0, 70) + generate_words(n, 30)))
        for n in range(1, 601)
    ]
    assert near_duplicate_classes(table(spark, rows)).filter("keep").count() == 600
    assert sum(block_row_counts) < 3 * 600


def test_edge_case_rows_deduplicate_to_one_row_per_cluster(spark):
    near_duplicate_text = EDGE_CASE_ROWS[8][1].replace("little", "no", 1) + " at all"
    docs = add_conflicting_columns(
        table(
            spark,
            [*EDGE_CASE_ROWS, (None, "ONE!"), (40, near_duplicate_text), (41, "?!")],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(
        deduplicated.collect()
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), set(EDGE_CASE_ROWS) - {(1, "")}
    )
    duplicates = near_duplicate_classes(docs).filter("NOT keep").drop("keep")
    assert_rows_equal(duplicates, [(1, 0), (6, 6), (None, 6), (40, 8), (41, 5)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []
