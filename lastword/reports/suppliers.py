"""Supplier reports: shortest lead time per product and groups of alternative suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from lastword.feeds import SUPPLIER
from lastword.functions.values import all_not_null
from lastword.operators.components import connected_components
from lastword.operators.joins import lookup_join
from lastword.session import materialize
from lastword.sources.tables import read_current, read_keys


def get_fastest_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the supplier with the shortest positive lead time for each product.

    Ties are broken by the lowest supplier code.
    """
    supplier_products = read_current(spark, source, SUPPLIER, "leadtime")
    return (
        supplier_products.filter(all_not_null("supplier_code") & (col("leadtime") > 0))
        .groupBy(col("product_id").alias("product_code"))
        .agg(F.min(struct("leadtime", "supplier_code")).alias("fastest"))
        .select("product_code", "fastest.supplier_code", "fastest.leadtime")
    )


def supplier_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group suppliers into connected components linked by shared products.

    Each supplier of a product gets an edge to its representative, the supplier with the lowest
    code. This yields the same components as linking every pair, and lets each product be counted
    once, through its representative.
    """
    supplier_products = (
        read_keys(spark, source, SUPPLIER)
        .filter(all_not_null(*SUPPLIER.key))
        .distinct()
    )
    representatives = supplier_products.groupBy("product_id").agg(
        F.min("supplier_code").alias("leader")
    )
    edges = materialize(
        lookup_join(supplier_products, representatives, ["product_id"])
        .groupBy("supplier_code", "leader")
        .count(),
        "supplier-links",
    )
    components = connected_components(
        edges.select("supplier_code", "leader").toDF("a", "b")
    )
    represented_count = when(
        col("supplier_code") == col("leader"), col("count")
    ).otherwise(0)
    suppliers = edges.groupBy("supplier_code").agg(
        F.sum(represented_count).alias("products_led")
    )
    with_component = lookup_join(
        suppliers, components.toDF("supplier_code", "component"), ["supplier_code"]
    )
    members = materialize(
        with_component.withColumn("component", coalesce("component", "supplier_code")),
        "supplier-groups",
    )
    groups = members.groupBy("component").agg(
        F.min("supplier_code").alias("group_code"),
        count("*").alias("group_suppliers"),
        F.sum("products_led").alias("group_products"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "products_led")
