"""Schemas for all datasets that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
PRICE = DecimalType(10, 2)
DISCOUNT = DecimalType(4, 2)
REVENUE = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten fields of a raw order line, in file order.
FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "category",
    "product",
    "quantity",
    "unit_price",
    "discount",
)
NUMERIC_FIELDS = ("quantity", "unit_price", "discount")

# Defaults for a missing region on an incoming line, and for a missing category when a stored line is restated.
UNKNOWN_REGION = "Unknown"
UNKNOWN_CATEGORY = "Unknown"

RAW_FIELDS = build_schema(**dict.fromkeys(FIELDS, TEXT))
RAW_LINES = build_schema(RAW_FIELDS, ds=DATE)
RESENT_LINES = build_schema(RAW_LINES, delivered_at=TIMESTAMP)
REJECTED_LINES = build_schema(RAW_LINES, reason=TEXT)
UPLOADS = build_schema(
    file_id=LONG, file_name=TEXT, ds=DATE, arrived_at=TIMESTAMP, content=TEXT
)
BROKEN_UPLOADS = build_schema(UPLOADS, status=TEXT)
CATALOG = build_schema(product=TEXT, category=TEXT)

_LINE_ATTRIBUTES = build_schema(
    order_id=TEXT,
    order_date=DATE,
    customer_id=LONG,
    customer_name=TEXT,
    region=TEXT,
    category=TEXT,
    product=TEXT,
)
CLEAN_LINES = build_schema(
    build_schema(ds=DATE),
    _LINE_ATTRIBUTES,
    quantity=DOUBLE,
    unit_price=DOUBLE,
    discount=DOUBLE,
    revenue=DOUBLE,
)
SALE = build_schema(
    _LINE_ATTRIBUTES, quantity=INT, unit_price=PRICE, discount=DISCOUNT, revenue=REVENUE
)
SALE_COLUMNS = tuple(SALE.names)
FACTS = build_schema(SALE, loaded_at=TIMESTAMP)

# On disk, imported history may lack ``is_high_value``, and only merged lines have ``line_key`` and ``first_ds``.
# Only restated rows have ``loaded_as``, a hash of their originally loaded values.
STORED_FACTS = build_schema(
    FACTS, is_high_value=BOOLEAN, line_key=BINARY, first_ds=DATE, loaded_as=BINARY
)

MEASURES = build_schema(orders=LONG, units=LONG, revenue=MONEY_TOTAL)
DAILY_KEY = ("order_date", "region", "category")
DAILY_ROLLUP = build_schema(
    build_schema(order_date=DATE, region=TEXT, category=TEXT), MEASURES
)
TOTALS_KEY = ("order_date", "region")
REGION_TOTALS = build_schema(build_schema(order_date=DATE, region=TEXT), MEASURES)
MONTHLY_ROLLUP = build_schema(
    build_schema(month=DATE, region=TEXT, category=TEXT), MEASURES, days=LONG
)
PRODUCT_UNITS = build_schema(
    order_date=DATE, product=TEXT, quantity=LONG, version=TEXT, month=DATE
)
CHART_POINTS = build_schema(chart=TEXT, position=INT, label=TEXT, value=MONEY_TOTAL)
