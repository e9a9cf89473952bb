"""Helpers for building test inputs and comparing results. All names, IDs and amounts in the tests are synthetic."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.warehouse import Warehouse

SCHEMAS = {
    "raw_order_lines": schemas.RAW_LINES,
    "resent_order_lines": schemas.RESENT_LINES,
    "raw_csv_files": schemas.UPLOADS,
    "fact_sales": schemas.FACTS,
    "product_catalog": schemas.CATALOG,
    "agg_daily_sales": schemas.DAILY_ROLLUP,
    "total_daily_sales": schemas.REGION_TOTALS,
}


def june(day: int) -> date:
    return date(2026, 6, day)


def line(day: int = 1, **overrides: object) -> dict:
    """Build a valid raw order line for the given day in June, with optional field overrides."""
    return {
        "order_id": "o1",
        "order_date": june(day).isoformat(),
        "customer_id": "1001",
        "customer_name": "Ann Lee",
        "region": "North",
        "category": "Home",
        "product": "Lamp",
        "quantity": "2",
        "unit_price": "10.00",
        "discount": "0",
        "ds": june(day),
        **overrides,
    }


def fact(day: int | date = 1, **overrides: object) -> dict:
    """Build a fact row for a date or a day in June, with optional overrides. Decimals may be strings or numbers."""
    row = {
        "order_id": "f1",
        "order_date": day if isinstance(day, date) else june(day),
        "customer_id": 1001,
        "customer_name": "Ann Lee",
        "region": "North",
        "category": "Home",
        "product": "Lamp",
        "quantity": 1,
        "unit_price": 5,
        "discount": 0,
        "revenue": 5,
        "loaded_at": datetime(2026, 6, 30, 6),
        **overrides,
    }
    decimals = {
        name: Decimal(str(row[name]))
        for name in ("unit_price", "discount", "revenue")
        if row[name] is not None
    }
    return {**row, **decimals}


def record(
    number: int,
    day: int = 1,
    name: str = "Bo",
    price: str = "5",
    sold: str | None = None,
) -> str:
    """Build a valid CSV record for the given day in June."""
    return f"o{number},{sold or june(day)},7,{name},North,Home,Mug,1,{price},0"


def write_landing_file(
    warehouse: Warehouse, name: str, *records: str, finished: bool = True
) -> Path:
    """Write a CSV file to the landing zone. Part files in a directory also get a ``_SUCCESS`` marker if ``finished``."""
    path = Path(warehouse.landing.path.removeprefix("file:"), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(schemas.FIELDS), *records]))
    if finished and "/" in name:
        path.with_name("_SUCCESS").touch()
    return path


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return create_local_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_LINES)


def make_fact_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.FACTS)


def add_parquet_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table in ``data_dir``."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        path / f"{uuid4().hex}.parquet",
    )


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df, *columns))


def run_sql(data_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` as views, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and comparing doubles with a tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = collect_tuples(result_df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_partition_files(path: str) -> dict[str, set[str]]:
    """Return the file names in each partition of a table. The names change whenever the partition is written."""
    root = Path(path.removeprefix("file:"))
    return {
        partition.name.partition("=")[2]: {file.name for file in partition.iterdir()}
        for partition in root.glob("*=*")
    }


def rewritten(files_before: dict[str, set[str]], path: str) -> set[str]:
    """Return the partitions written since ``files_before`` was captured with ``list_partition_files``."""
    return {
        partition
        for partition, file_names in list_partition_files(path).items()
        if files_before.get(partition) != file_names
    }


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each stage of its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]


def _row_sort_key(row: tuple) -> tuple:
    exact = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    rounded = [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, rounded


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
