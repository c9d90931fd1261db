"""Linear models as plain weights: fitted by Spark ML, stored as a row, applied as an expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lastword.sinks.publish import publish_table

INTERCEPT = "intercept"

Weights = Mapping[str, float]


def fit_weights(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> Weights:
    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    model = estimator.fit(examples.withColumn("features", vector))
    return {INTERCEPT: model.intercept} | dict(
        zip(features, model.coefficients.toArray().tolist())
    )


def linear_score(weights: Weights) -> Column:
    terms = (
        col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, lit(weights[INTERCEPT]))


def store_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    columns = (lit(weight).alias(name) for name, weight in weights.items())
    publish_table(spark.range(1, numPartitions=1).select(*columns), path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    return spark.read.parquet(path).first().asDict()
