"""Synthetic order lines with realistic data quality defects, for populating test warehouses at any volume.

Output is deterministic: a day's lines depend only on the date, its line count, the catalog and the seed.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range, date_seed, date_literal
from tillbook.functions.draws import RowRandom
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import with_running_totals
from tillbook.schemas import FIELDS, PRICE
from tillbook.session import get_task_count
from tillbook.sources.scratch import materialize

# The regions and ranges that a line's values are sampled from.
REGIONS = ("North", "South", "East", "West", "Central")
LINES_PER_DAY = 400
CUSTOMER_ID_RANGE = (1000, 1200)
QUANTITY_RANGE = (1, 8)
PRICE_CENTS_RANGE = (500, 50_000)
DISCOUNTS = ("0", "0", "0", "0.05", "0.1", "0.15", "0.2")

# How often each defect is injected.
BLANK_REGION_RATE = 0.05
BLANK_PRICE_RATE = 0.03
BAD_QUANTITY_RATE = 0.10
BAD_QUANTITIES = ("0", "-1")
LINES_PER_DUPLICATE = 50

_GIVEN_NAMES = (
    "Ada",
    "Bruno",
    "Chen",
    "Dara",
    "Elif",
    "Farid",
    "Greta",
    "Hugo",
    "Ines",
    "Jonas",
    "Kavya",
    "Luis",
)
_FAMILY_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Endo",
    "Fischer",
    "Gill",
    "Haddad",
    "Ivanov",
    "Jensen",
    "Kim",
)
_LINES_PER_BLOCK = 250_000


def generate_catalog(
    spark: SparkSession, categories: int = 6, products_each: int = 10
) -> DataFrame:
    """Generate a synthetic catalog in which ``Category 1`` contains ``Product 1-1``, and so on."""
    category_index = F.floor(F.col("id") / products_each) + 1
    product_index = F.col("id") % products_each + 1
    return spark.range(categories * products_each, numPartitions=1).select(
        F.format_string("Product %d-%d", category_index, product_index).alias(
            "product"
        ),
        F.format_string("Category %d", category_index).alias("category"),
    )


def daily_volumes(
    spark: SparkSession, start: date, end: date, lines_per_day: int = LINES_PER_DAY
) -> DataFrame:
    """Return the same ``lines`` count for every ``ds`` from ``start`` to ``end``; empty if the range is reversed."""
    days = explode_date_range(date_literal(start), date_literal(end))
    return spark.range(1, numPartitions=1).select(
        days.alias("ds"), F.lit(lines_per_day).cast("bigint").alias("lines")
    )


def generate_sales(
    volumes: DataFrame, catalog: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Generate defect-free raw lines: ``lines`` rows for each ``ds`` in ``volumes``, indexed by ``line``.

    ``catalog`` has ``product`` and ``category`` columns and can be any size. It defaults to ``generate_catalog``.
    """
    rng = _create_draws(seed)
    catalog = generate_catalog(volumes.sparkSession) if catalog is None else catalog
    values = {
        "order_id": rng.uuid("order_id"),
        "order_date": F.col("ds"),
        "customer_id": rng.integer("customer_id", *CUSTOMER_ID_RANGE),
        "customer_name": F.concat_ws(
            " ", rng.pick("given", _GIVEN_NAMES), rng.pick("family", _FAMILY_NAMES)
        ),
        "region": rng.pick("region", REGIONS),
        "quantity": rng.integer("quantity", *QUANTITY_RANGE),
        "unit_price": (
            rng.integer("unit_price", *PRICE_CENTS_RANGE).cast(PRICE) * Decimal("0.01")
        ).cast(PRICE),
        "discount": rng.pick("discount", DISCOUNTS),
    }
    lines = _with_products(_expand_volumes(volumes), catalog, rng)
    return lines.withColumns(
        {name: value.cast("string") for name, value in values.items()}
    )


def _with_products(lines: DataFrame, catalog: DataFrame, rng: RowRandom) -> DataFrame:
    """Sample a category and then one of its products for each line, by joining on their indexes in name order.

    Each category gets a header row before its products, so that one running-total pass indexes both.
    """
    valid_catalog = catalog.select("category", "product").dropna()
    headers = valid_catalog.groupBy("category").agg(F.count("*").alias("choices"))
    is_header = F.isnull("product")
    counts = {"shelves": is_header.cast("int"), "products": (~is_header).cast("int")}
    indexed = materialize(
        with_running_totals(
            valid_catalog.unionByName(headers, True), ["category", "product"], counts
        )
    )
    if not (totals := indexed.first()):
        raise ValueError("The generator needs a catalog with at least one product.")
    category_index = F.col("shelves_so_far")
    product_index = F.col("products_so_far")
    categories = indexed.where(is_header).select(
        category_index.alias("shelf"), product_index.alias("before"), "choices"
    )
    products = indexed.where(~is_header).select(
        product_index.alias("position"), "category", "product"
    )
    with_category = lines.withColumn(
        "shelf", rng.integer("category", 1, totals.shelves_total)
    )
    with_category = with_category.join(broadcast_if_small(categories), "shelf")
    with_position = with_category.withColumn(
        "position", F.col("before") + rng.integer("product", 1, F.col("choices"))
    )
    return with_position.join(broadcast_if_small(products), "position").select(
        *lines.columns, "category", "product"
    )


def inject_defects(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Null out some regions and prices, and make some quantities zero or negative, all independently."""
    rng = _create_draws(seed)

    def corrupt_column(name: str, rate: float, bad_value: Column) -> Column:
        return F.when(rng.chance(f"spoil {name}", rate), bad_value).otherwise(
            F.col(name)
        )

    return lines.withColumns(
        {
            "region": corrupt_column("region", BLANK_REGION_RATE, F.lit(None)),
            "unit_price": corrupt_column("unit_price", BLANK_PRICE_RATE, F.lit(None)),
            "quantity": corrupt_column(
                "quantity", BAD_QUANTITY_RATE, rng.pick("bad quantity", BAD_QUANTITIES)
            ),
        }
    )


def inject_duplicates(lines: DataFrame) -> DataFrame:
    """Add an exact duplicate of one in fifty lines (at least one per day), marked by the ``copy`` column.

    Lines are sampled independently, so taking those with the lowest indexes introduces no bias.
    """
    should_duplicate = F.col("line") < F.greatest(
        F.floor(F.col("lines") / LINES_PER_DUPLICATE), F.lit(1)
    )
    return lines.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), should_duplicate.cast("int")))
    )


def shuffle_rows(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Randomize the order of each day's lines within each partition, so that duplicates aren't adjacent."""
    # A sort expression is re-evaluated for every comparison, whereas a column is computed only once.
    with_sort_key = lines.withColumn(
        "_place", F.xxhash64(_create_draws(seed).bits("place"), "copy")
    )
    return with_sort_key.sortWithinPartitions("ds", "_place").drop("_place")


def generate_messy_lines(
    volumes: DataFrame, catalog: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Generate raw lines with defects and duplicates, in random order.

    Lines are only shuffled across partitions if the catalog is too large to broadcast.
    """
    lines = inject_duplicates(
        inject_defects(generate_sales(volumes, catalog, seed), seed)
    )
    return shuffle_rows(lines, seed).select("ds", *FIELDS)


def _create_draws(seed: int) -> RowRandom:
    return RowRandom([F.lit(seed), date_seed("ds"), F.col("line")])


def _expand_volumes(volumes: DataFrame) -> DataFrame:
    """Split each day into blocks of bounded size and repartition them before exploding to one row per line."""
    blocks = (
        volumes.where(F.col("lines") > 0)
        .withColumn("blocks", F.ceil(F.col("lines") / _LINES_PER_BLOCK))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .repartition(get_task_count(volumes.sparkSession), "ds", "block")
    )
    line_index = F.explode(F.sequence("block", F.col("lines") - 1, "blocks"))
    return blocks.select("ds", "lines", line_index.alias("line"))
