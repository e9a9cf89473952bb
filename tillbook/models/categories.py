"""Product category prediction from the character n-grams that a name shares with catalog names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_name
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import most_frequent
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_catalog, read_facts

_NGRAM_LENGTH = 4


def predict_categories(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` for each distinct ``product``, using only the catalog as training data.

    Each n-gram votes for the categories it occurs in, weighted by purity so that n-grams spread across many categories
    contribute little. Names with no matching n-grams fall back to the most frequent category.
    """
    catalog_ngrams = catalog.select(
        F.col("category").alias("predicted_category"),
        _explode_char_ngrams().alias("gram"),
    )
    purity = F.col("count") / F.sum("count").over(Window.partitionBy("gram"))
    weights = (
        catalog_ngrams.groupBy("gram", "predicted_category")
        .count()
        .withColumn("vote", F.ceil(1000 * purity * purity))
    )
    votes = join_back(
        products.select("product", _explode_char_ngrams().alias("gram")),
        materialize(weights),
        ["gram"],
    )
    predictions = most_frequent(votes, "predicted_category", ["product"], F.col("vote"))
    default_category = most_frequent(catalog, "category", []).scalar()
    return products.join(predictions, "product", "left").withColumn(
        "predicted_category", F.coalesce("predicted_category", default_category)
    )


def classify_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product missing from the catalog, alongside its most frequently recorded category."""
    catalog = read_catalog(spark, data_dir)
    order_counts = materialize(
        read_facts(spark, data_dir)
        .where(F.col("product").isNotNull())
        .groupBy("product", F.col("category").alias("filed_category"))
        .agg(F.count("*").alias("orders"))
        .join(catalog, "product", "left_anti")
    )
    labels = most_frequent(order_counts, "filed_category", ["product"], F.col("orders"))
    products = (
        order_counts.groupBy("product")
        .agg(F.sum("orders").alias("orders"))
        .join(labels, "product", "left")
    )
    return predict_categories(products, catalog)


def _explode_char_ngrams() -> Column:
    """Explode the product name, padded with a space at each end, into its distinct character 4-grams."""
    padded = F.concat(F.lit(" "), F.lower(normalize_name("product")), F.lit(" "))
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
        )
    )
