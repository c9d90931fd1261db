"""Product category suggestions based on description and brand.

Each word and brand casts a vote for the categories it is typical of, weighted by how reliably it
predicts them. The model is a table of these votes and is applied with a join, so it never has to
fit on a single machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    struct,
    trim,
)

from lastword.feeds import PRODUCT
from lastword.functions.values import all_not_null
from lastword.operators.joins import lookup_join, union_all
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_current

# A term is typical of a category if at least this share of the products with the term are in it.
TYPICAL_SHARE = 0.2


def train_category_model(products: DataFrame) -> DataFrame:
    """Compute `votes` per `term` and `category_code`. The null term holds the largest category."""
    terms = products.select(_explode_terms().alias("term"), "category_code")
    term_counts = terms.groupBy("term", "category_code").count()
    term_totals = term_counts.groupBy("term").agg(F.sum("count").alias("total"))
    # Smooth the denominator so a term seen once doesn't get full confidence. Votes are integers
    # so that their sums, and therefore ties, don't depend on summation order.
    confidence = col("count") / (col("total") + 1)
    votes = (
        lookup_join(term_counts, term_totals, ["term"], "inner")
        .filter(col("count") >= TYPICAL_SHARE * col("total"))
        .select(
            "term",
            "category_code",
            F.round(confidence**2 * 1e6).cast("long").alias("votes"),
        )
    )
    category_counts = products.groupBy("category_code").count()
    return union_all(
        [votes, category_counts.agg(_best_category("count").alias("category_code"))]
    )


def suggest_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add `suggested_code`: the category with the most votes, falling back to the largest one."""
    terms = products.select("product_code", _explode_terms().alias("term"))
    predictions = (
        lookup_join(terms, model, ["term"], "inner")
        .groupBy("product_code", "category_code")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_code")
        .agg(_best_category("votes").alias("suggested_code"))
    )
    default_category = model.filter(isnull("term")).select("category_code").scalar()
    suggestions = lookup_join(products, predictions, ["product_code"])
    return suggestions.withColumn(
        "suggested_code", coalesce("suggested_code", default_category)
    )


def product_category_suggestions(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    new_from: int = 20240101,
) -> DataFrame:
    """Suggest categories for products that lack one or were created on or after date id `new_from`.

    The model is trained on all other products.
    """
    columns = ["product_desc", "product_brand", "create_date_id", "category_code"]
    products = read_current(spark, source, PRODUCT, *columns).filter(
        all_not_null("product_code")
    )
    is_train = all_not_null("category_code", "create_date_id") & (
        col("create_date_id") < new_from
    )
    model_path = resolve_output(spark, output).model("category_votes")
    model = publish_table(train_category_model(products.filter(is_train)), model_path)
    suggestions = suggest_categories(products.filter(~is_train), model)
    return suggestions.select("product_code", "category_code", "suggested_code")


def _explode_terms() -> Column:
    """Explode a product into one row per distinct description word, plus one for the brand."""
    description = lower(coalesce("product_desc", lit("")))
    words = regexp_extract_all(description, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    brand = concat(lit("brand:"), nullif(lower(trim("product_brand")), lit("")))
    return explode(array_compact(array_union(words, array(brand))))


def _best_category(score_column: str) -> Column:
    """Return the highest-scoring category, breaking ties by lowest category code."""
    return F.min(struct(-col(score_column), "category_code"))["category_code"]
