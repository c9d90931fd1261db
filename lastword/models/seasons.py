"""Product clustering by seasonal sales profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, element_at, lit, sqrt, when

from lastword.feeds import SALES
from lastword.functions.values import all_not_null, sum_or_zero
from lastword.operators.joins import lookup_join
from lastword.session import materialize
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_current

MONTHS = range(1, 13)


def season_profiles(sales: DataFrame) -> DataFrame:
    """Return each product's total `units` and a `profile` of their share per calendar month."""
    quantity = col("sales_quantity")
    valid_sales = sales.filter(
        all_not_null("product_code", "sales_date") & (quantity > 0)
    )
    monthly = (
        sum_or_zero(when(F.month("sales_date") == month, quantity)) for month in MONTHS
    )
    return valid_sales.groupBy("product_code").agg(
        F.sum(quantity).alias("units"),
        array(*(units / F.sum(quantity) for units in monthly)).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each profile a `cluster_id` using k-means."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # The default solver processes rows in blocks and fails on a single-row block.
    kmeans = KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster_id")
    return kmeans.fit(features_df).transform(features_df).drop("features")


def product_season_clusters(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    clusters: int = 4,
    min_units: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Cluster products by monthly sales profile and store each cluster's centroid (mean profile).

    `distance` is the Euclidean distance to the centroid; lower is more typical. Products with fewer
    than `min_units` units are excluded, as their sales are too sparse to show seasonality.
    """
    profiles = season_profiles(read_current(spark, source, SALES, "sales_quantity"))
    profiles = materialize(
        profiles.filter(col("units") >= min_units), "season-profiles"
    )
    assignments = cluster_profiles(profiles, clusters, seed)
    mean_profile = array(*(avg(element_at("profile", month)) for month in MONTHS))
    centroids = publish_table(
        assignments.groupBy("cluster_id").agg(mean_profile.alias("mean_profile")),
        resolve_output(spark, output).model("season_profiles"),
    )
    diffs = (element_at("profile", m) - element_at("mean_profile", m) for m in MONTHS)
    distance = sqrt(sum(diff**2 for diff in diffs)).alias("distance")
    with_centroids = lookup_join(assignments, centroids, ["cluster_id"])
    return with_centroids.select("product_code", "units", "cluster_id", distance)
