"""Tests for toxicity scoring. The abusive words and insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from lastword.llm.queries import toxicity_scores
from lastword.llm.toxicity import ToxicityModel, fit_toxicity
from lastword.llm.toxicity_features import FEATURES, Lexicon, TextBatch
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    generate_words,
    table,
    add_conflicting_columns,
)

EMPTY_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int8))


def features(*texts):
    return [
        dict(zip(FEATURES, row))
        for row in TextBatch(list(texts)).features(EMPTY_LEXICON)
    ]


def generate_toxic_text(seed, suffix_chars="aeiou"):
    rng = random.Random(seed)
    words = generate_words(seed, 60)
    for position in rng.sample(range(60), 4):
        words[position] = "grumbl" + "".join(rng.choices(suffix_chars, k=2))
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else " ".join(generate_words(n, 60)))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    labels += [(None, 1), (0, None), (1, 0), (100, 1), (100, 0), (101, 7), (9999, 1)]
    docs = add_conflicting_columns(table(spark, [*rows, *EDGE_CASE_ROWS]), "toxic")
    return fit_toxicity(
        docs,
        add_conflicting_columns(create_labels_df(spark, labels), "text"),
        n_trees=5,
    )


def test_features_match_expected_values():
    near, far, masked, shouted = features(
        "you are an idiot",
        "an idiot built this bridge over the river for you",
        "1d10t stuuupid f o o l",
        "GO AWAY now!!",
    )
    assert near["insult_density"] == near["addressed_density"] == 1 / 4
    assert (near["second_person_proximity"], far["second_person_proximity"]) == (
        1 / 3,
        1 / 8,
    )
    assert far["addressed_density"] == 0
    assert (
        masked["insult_density"]
        == masked["masked_rate"]
        == masked["stretched_rate"]
        == 1 / 6
    )
    assert masked["spaced_out_rate"] == 2 / 6
    assert (shouted["shouted_rate"], shouted["exclamation_rate"]) == (2 / 3, 2 / 14)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["you", "idiot", "", "a b", "c $", "IDIOT idiot", "ll", "l!", "@"]
    assert features(*texts) == [features(text)[0] for text in texts]


def test_detects_unseen_variants_of_learned_stem(spark, model):
    rows = [
        (n, generate_toxic_text(n, "xyz") if n % 2 else " ".join(generate_words(n, 60)))
        for n in range(1000, 1040)
    ]
    clean_docs = model.drop_toxic(table(spark, rows))
    assert [row.doc_id for row in clean_docs.collect()] == list(range(1000, 1040, 2))
    assert physical_plan(clean_docs).count("ArrowEvalPython") == 1


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = table(spark, [(1, generate_toxic_text(1)), (2, "kind words"), (3, None)])
    for name, fitted in (("trees", model), ("constant", ToxicityModel(0.25))):
        fitted.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert loaded.score(docs).collect() == fitted.score(docs).collect()


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = add_conflicting_columns(table(spark, EDGE_CASE_ROWS), "score")
    rows = model.score(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(rows)
    assert all(0 <= row.score < 0.3 for row in rows) and rows[0].score == rows[1].score
    assert model.drop_toxic(docs).collect() == docs.collect()
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, rate", [([], 0.0), ([(6, 0), (7, 0)], 0.0), ([(7, 1)], 1.0)]
)
def test_falls_back_to_base_rate_without_both_classes(spark, labels, rate):
    docs = table(spark, EDGE_CASE_ROWS)
    scored = fit_toxicity(docs, create_labels_df(spark, labels)).score(docs)
    assert {row.score for row in scored.collect()} == {rate}


def test_training_respects_max_labels(spark):
    docs = table(spark, [(n, generate_toxic_text(n)) for n in range(40)])
    labels = create_labels_df(spark, [(n, n % 2) for n in range(40)])
    assert fit_toxicity(docs, labels, max_labels=1).base_rate in (0, 1)


def test_held_out_metrics_meet_thresholds(spark, large_source):
    scores = toxicity_scores(spark, large_source)
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    scores_with_labels = scores.join(
        spark.read.parquet(f"{large_source}/labels.parquet"), "doc_id"
    )
    recall, precision, brier_score = (
        scores_with_labels.filter("held_out")
        .agg(
            avg(when(col("toxic") == 1, col("predicted"))),
            avg(when(col("predicted") == 1, col("toxic"))),
            avg((col("score") - col("toxic")) ** 2),
        )
        .first()
    )
    assert recall > 0.9 and precision > 0.9 and brier_score < 0.02
