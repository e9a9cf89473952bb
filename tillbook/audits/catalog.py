"""Naming consistency audits for products, categories and regions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_total
from tillbook.functions.text import normalize_name
from tillbook.operators.joins import join_back
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_catalog, read_facts

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def find_catalog_mismatches(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find products that are not in the catalog (``unlisted``), in the wrong category (``misfiled``) or ``unsold``."""
    product_sales = (
        facts.where(F.col("product").isNotNull())
        .groupBy("product", "category")
        .agg(F.count("*").alias("orders"), money_total().alias("revenue"))
    )
    catalog_products = catalog.select(
        "product", F.col("category").alias("listed_category")
    )
    mismatch_type = (
        F.when(F.isnull("orders"), "unsold")
        .when(F.isnull("listed_category"), "unlisted")
        .when(~F.col("category").eqNullSafe(F.col("listed_category")), "misfiled")
    )
    return (
        product_sales.join(catalog_products, "product", "full")
        .select(
            mismatch_type.alias("problem"),
            "product",
            "category",
            "listed_category",
            "orders",
            "revenue",
        )
        .where(F.col("problem").isNotNull())
        .fillna(0, ["orders", "revenue"])
    )


def find_unlisted_products(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the product names in the fact table that are missing from the catalog, with their ``orders`` count."""
    order_counts = (
        facts.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count("*").alias("orders"))
    )
    return order_counts.join(catalog, "product", "left_anti")


def fuzzy_match_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the closest ``matched_product`` within two edits of each ``product`` and its ``distance``, or nulls if none.

    To avoid a cross join, each catalog name is split into three segments that serve as blocking keys. Two edits leave
    at least one segment intact and shift it by at most two positions, so joining on segments finds every match.
    Levenshtein distance is computed only for those candidate pairs.
    """
    catalog_segments = (
        catalog.select(
            F.col("product").alias("matched_product"),
            normalize_name("product").alias("listed_name"),
        )
        .withColumn("length", F.length("listed_name"))
        .withColumn("piece", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("text", _extract_segment("listed_name", shift=F.lit(0)))
    )
    probe_segments = (
        products.select("product", normalize_name("product").alias("name"))
        .withColumn(
            "length",
            _explode_range(
                F.length("name") - MAX_EDIT_DISTANCE,
                F.length("name") + MAX_EDIT_DISTANCE,
            ),
        )
        .join(catalog_segments, "length", "left_semi")
        .withColumn("piece", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
        .withColumn("text", _extract_segment("name", shift=F.col("shift")))
    )
    matches = (
        probe_segments.join(catalog_segments, ["length", "piece", "text"])
        .withColumn("distance", F.levenshtein("name", "listed_name"))
        .where(F.col("distance") <= MAX_EDIT_DISTANCE)
        .groupBy("product")
        .agg(F.min(F.struct("distance", "matched_product")).alias("best"))
        .select("product", "best.matched_product", "best.distance")
    )
    return join_back(products, matches, ["product"], "left")


def find_spelling_variants(facts: DataFrame) -> DataFrame:
    """Find region and category labels that differ from a more frequent one only in case, whitespace or Unicode form."""
    labels = (
        facts.unpivot("revenue", ["region", "category"], "field", "label")
        .where(F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.count("*").alias("orders"), money_total().alias("revenue"))
    )
    normalized = F.trim(F.regexp_replace("label", r"(?U)\s+", " "))
    variant_window = Window.partitionBy(
        "field", F.collate(normalized, "UNICODE_CI")
    ).orderBy(F.desc("orders"), "label")
    return (
        labels.withColumn("usual_label", F.first("label").over(variant_window))
        .where(F.col("label") != F.col("usual_label"))
        .select("field", "label", "usual_label", "orders", "revenue")
    )


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table against the product catalog."""
    return find_catalog_mismatches(
        read_facts(spark, data_dir), read_catalog(spark, data_dir)
    )


def match_products_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled product names to catalog names, so that rankings aren't split across spellings."""
    catalog = read_catalog(spark, data_dir)
    return fuzzy_match_products(
        materialize(find_unlisted_products(read_facts(spark, data_dir), catalog)),
        catalog,
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split a region or category in reports, each with its most frequent spelling."""
    return find_spelling_variants(read_facts(spark, data_dir))


def _explode_range(start: Column | int, end: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def _extract_segment(col_name: str, shift: Column) -> Column:
    """Extract a substring of ``col_name``, using the row's ``length`` and ``piece`` for bounds, offset by ``shift``."""
    start = F.floor(F.col("length") * F.col("piece") / _NUM_SEGMENTS)
    end = F.floor(F.col("length") * (F.col("piece") + 1) / _NUM_SEGMENTS)
    return F.when(
        start + shift >= 0,
        F.substring(
            col_name, (start + shift + 1).cast("int"), (end - start).cast("int")
        ),
    )
