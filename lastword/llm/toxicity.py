"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

Training has three steps. A lexicon is learned from word and stem frequencies in toxic and clean
texts. Trees are fitted to the features in `toxicity_features`. An isotonic regression, fitted on a
held-out fold, then maps the trees' output to a probability.

Scoring a text with a lexicon built from that same text leaks its label. To avoid this, the training
texts are split into folds, and each fold's features are computed with an out-of-fold lexicon.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lastword import files
from lastword.llm.frames import (
    broadcast_if_small,
    prepare_workers,
    store,
    sanitized_text,
    with_batch_columns,
)
from lastword.llm.toxicity_features import FEATURES, Lexicon, TextBatch

THRESHOLD = 0.3
FOLDS = 5

_CALIBRATION_FOLD = 0
_ROWS_PER_TRAINING_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If training lacked either class, it has no trees and returns `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic, based on the text alone.

        Rows are scored independently at any text length, so duplicates and null ids are preserved.
        Null text is scored as an empty string, and empty input returns an empty DataFrame. An
        existing `score` column is replaced; all other columns pass through.
        """
        scored_row = col("row").withField("score", col("score"))
        return self._scored_rows(docs).select(scored_row.alias("row")).select("row.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        # Avoid a filter: predicate pushdown would cause the features to be computed twice.
        non_toxic_rows = when(col("score") < threshold, array("row"))
        return self._scored_rows(docs).select(inline(non_toxic_rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        metadata = {"base_rate": self.base_rate}
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
            metadata["lexicon"] = [column.tolist() for column in self.lexicon]
        files.create_text_file(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        if "lexicon" not in metadata:
            return cls(metadata["base_rate"])
        terms, grades = metadata["lexicon"]
        return cls(
            metadata["base_rate"],
            Lexicon(np.array(terms, np.uint64), np.array(grades, np.int8)),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        df = docs.select(struct("*").alias("row"), sanitized_text().alias("text"))
        if self.trees is None:
            return df.withColumn("score", lit(self.base_rate))
        features_df = _as_vectors(_with_features(df, [self.lexicon], lit(0)))
        scored = self.calibration.transform(_with_raw_score(self.trees, features_df))
        # The calibration curve has flat segments. Blend in 0.1% of the raw score to break ties.
        return scored.withColumn(
            "score", col("score") + (col("raw") - col("score")) / 1000
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses at most `max_labels` labelled documents, sampled by id hash. The lexicon is chosen
    from the `max_terms` most frequent terms in toxic documents. Labels that contain a null or have
    no matching document are ignored. An id with conflicting labels is treated as toxic.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    examples = texts.join(
        broadcast_if_small(_sample_labels(labels, max_labels)), "doc_id"
    ).select("text", "label", pmod(xxhash64("text"), lit(FOLDS)).alias("fold"))
    lexicon, *out_of_fold_lexicons = _build_lexicons(examples, max_terms)
    features_df = _with_features(examples, out_of_fold_lexicons, col("fold")).drop(
        "text"
    )
    features_df = _as_vectors(store(features_df, "toxicity-examples"))
    is_train = col("fold") != _CALIBRATION_FOLD
    row_count, base_rate, train_toxic_rate = features_df.agg(
        count("*"), avg("label"), avg(when(is_train, col("label")))
    ).first()
    if train_toxic_rate in (None, 0, 1):
        return ToxicityModel(base_rate or 0.0)
    features_df = features_df.coalesce(row_count // _ROWS_PER_TRAINING_TASK + 1)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=512,
        minInstancesPerNode=3,
        seed=0,
    )
    gbt_model = classifier.fit(features_df.filter(is_train))
    calibration = _calibrate(_with_raw_score(gbt_model, features_df.filter(~is_train)))
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = labels.filter(isnotnull("doc_id") & label.isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    # Downsample first so that the global limit receives on the order of `max_labels` rows.
    sampled = valid_labels.filter(sample_key * valid_labels.count() < 2 * max_labels)
    return store(
        sampled.orderBy(sample_key, "doc_id").limit(max_labels), "toxicity-labels"
    )


def _build_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon built from all examples, followed by one out-of-fold lexicon per fold."""
    cell_sums = [
        F.sum((col("cell") == n).cast("long") * col("uses")) for n in range(2 * FOLDS)
    ]
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, cell long, uses long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        array(*cell_sums).alias("cells"),
        sum(cell_sums[1::2]).alias("toxic"),
        F.sum("uses").alias("uses"),
    )
    candidates = term_counts.filter(
        "term IS NULL OR (toxic >= 3 AND 2 * toxic >= uses)"
    )
    top = candidates.orderBy(isnotnull("term"), desc("toxic"), "term").limit(
        max_terms + 1
    )
    rows = top.select("term", "cells").collect() or [(None, [0] * len(cell_sums))]
    terms = np.array([term for term, _ in rows[1:]], np.int64).view(np.uint64)
    fold_counts = np.array([cell_counts for _, cell_counts in rows]).reshape(
        -1, FOLDS, 2
    )
    total_counts = fold_counts.sum(axis=1)
    base_rate = (total_counts[0, 1] + 1) / (total_counts[0].sum() + 2)
    count_tables = [
        total_counts,
        *(total_counts - fold_counts[:, fold] for fold in range(FOLDS)),
    ]
    return [
        Lexicon.learn(terms, table[1:, 1], table[1:, 0], base_rate)
        for table in count_tables
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences per (fold, label) cell. The null-term row holds the cell's total."""
    for batch in batches:
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for cell in np.unique(cells):
            texts = TextBatch(batch["text"].filter(cells == cell).to_pylist())
            terms, counts = np.unique(texts.term_uses(), return_counts=True)
            terms = pa.concat_arrays(
                [pa.array(terms.view(np.int64)), pa.nulls(1, pa.int64())]
            )
            freqs = np.append(counts, counts.sum())
            yield pa.record_batch(
                {"term": terms, "cell": np.full(len(freqs), cell), "uses": freqs}
            )


def _with_features(
    df: DataFrame, lexicons: Sequence[Lexicon], lexicon_id: Column
) -> DataFrame:
    def featurize(texts: pa.Array, lexicon_ids: pa.Array) -> pa.StructArray:
        lexicon_ids = lexicon_ids.to_numpy()
        matrix = np.zeros((len(texts), len(FEATURES)))
        for index in np.unique(lexicon_ids):
            batch = TextBatch(texts.filter(lexicon_ids == index).to_pylist())
            matrix[lexicon_ids == index] = batch.features(lexicons[index])
        features = pa.array(list(matrix), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([features], ["features"])

    return with_batch_columns(
        df, featurize, "features array<double>", col("text"), lexicon_id
    )


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "raw", vector_to_array(col("probability"))[1]
    )


def _calibrate(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit the calibration curve, adding anchors at (0, 0) and (1, 1) so it rises on small data."""
    anchors = holdout_df.sparkSession.range(2).selectExpr(
        "double(id) AS raw", "int(id) AS label"
    )
    regression = IsotonicRegression(featuresCol="raw", predictionCol="score")
    return regression.fit(holdout_df.select("raw", "label").union(anchors))
