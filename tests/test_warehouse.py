"""Test how reruns, corrections, invalid files and failures affect the warehouse tables."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_parquet_file,
    row_multiset,
    fact,
    make_fact_df,
    make_df,
    june,
    line,
    make_raw_df,
    rewritten,
    list_partition_files,
    collect_tuples,
)
from tillbook.audits.facts import check_rollup_keys, reconcile_rollups
from tillbook.errors import (
    ConstraintError,
    DataQualityError,
    EmptyLoadError,
    EmptyRollupError,
    LoadCountError,
)
from tillbook.functions.dates import list_days
from tillbook.operators.cleaning import clean_sales, clean_sales_with_counts
from tillbook.plans import compaction, intake, repairs, reports, rollups
from tillbook.plans.backfill import backfill, resume_backfill
from tillbook.plans.corrections import apply_deliveries, merge_lines
from tillbook.plans.daily import run_day, run_days
from tillbook.plans.loading import check_raw_files, load_fact, replace_fact_days
from tillbook.schemas import REJECTED_LINES, RESENT_LINES, SALE_COLUMNS
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse


def snapshot_tables(warehouse):
    return (
        row_multiset(warehouse.facts.read(), *SALE_COLUMNS),
        row_multiset(warehouse.daily.read()),
        row_multiset(warehouse.totals.read()),
    )


def load(warehouse, *lines):
    return {
        outcome.ds.day: outcome.status
        for outcome in backfill(warehouse, make_raw_df(warehouse.spark, lines))
    }


def run(warehouse, day, *lines):
    warehouse.landing.write(make_raw_df(warehouse.spark, lines))
    return run_day(warehouse, june(day))


def regions(table):
    return sorted(
        (day.day, region)
        for day, region in collect_tuples(table.read(), "order_date", "region")
    )


def test_daily_run_populates_all_tables_and_is_idempotent(warehouse):
    lines = [
        line(),
        line(),
        line(region=None, unit_price="600"),
        line(quantity="0"),
        line(order_date="2026-06-02"),
    ]
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    outcome = run(warehouse, 1, *lines)
    outcome.raise_for_status()
    assert (outcome.rows, outcome.file.other_day) == (2, 1)
    assert warehouse.staged.read().count() == 3
    assert (
        regions(warehouse.facts)
        == regions(warehouse.daily)
        == [(1, "North"), (1, "Unknown")]
    )
    assert sorted(
        collect_tuples(warehouse.facts.read(), "revenue", "is_high_value")
    ) == [(20, False), (1200, True)]
    assert all(
        loaded_at >= started_at
        for (loaded_at,) in collect_tuples(warehouse.read_fact(), "loaded_at")
    )
    assert set(list_partition_files(warehouse.reports.path)) == {
        "trend",
        "region",
        "category",
        "top_products",
    }

    first_snapshot = snapshot_tables(warehouse), row_multiset(warehouse.reports.read())
    run(warehouse, 1, *lines)
    assert (
        snapshot_tables(warehouse),
        row_multiset(warehouse.reports.read()),
    ) == first_snapshot


def test_empty_day_is_cleared_and_blocks_only_the_report(warehouse):
    run(warehouse, 1, line(1))
    run(warehouse, 2, line(2))
    report_files = list_partition_files(warehouse.reports.path)
    outcome = run(warehouse, 2, line(2, unit_price=""))
    with pytest.raises(EmptyLoadError):
        outcome.raise_for_status()
    assert (
        regions(warehouse.facts)
        == regions(warehouse.daily)
        == regions(warehouse.totals)
        == [(1, "North")]
    )
    assert warehouse.staged.read([june(2)]).isEmpty()
    assert not rewritten(report_files, warehouse.reports.path)


def test_missing_category_loads_facts_but_leaves_rollups_unchanged(warehouse):
    load(warehouse, line())
    _, daily, totals = snapshot_tables(warehouse)
    outcome = run(warehouse, 1, line(category="N/A", region="South"))
    with pytest.raises(ConstraintError):
        outcome.raise_for_status()
    assert regions(warehouse.facts) == [(1, "South")]
    assert snapshot_tables(warehouse)[1:] == (daily, totals)
    assert not warehouse.reports.partitions()


def test_missing_file_leaves_tables_unchanged(warehouse):
    load(warehouse, line())
    before = snapshot_tables(warehouse)
    with pytest.raises(DataQualityError, match="no file"):
        run_day(warehouse, june(1)).raise_for_status()
    assert run_days(warehouse, list_days(june(2), june(1))) == []
    assert snapshot_tables(warehouse) == before


def test_reload_drops_stale_groups_and_preserves_other_partitions(warehouse):
    load(warehouse, line(1), line(1, region="South"), line(2))
    files_before = {
        table.path: list_partition_files(table.path)
        for table in (warehouse.facts, warehouse.daily, warehouse.totals)
    }
    load(warehouse, line(1, region="West"))
    assert (
        regions(warehouse.daily)
        == regions(warehouse.totals)
        == [(1, "West"), (2, "North")]
    )
    assert [rewritten(files, path) for path, files in files_before.items()] == [
        {"2026-06-01"}
    ] * 3


def test_backfill_isolates_failures_per_day(spark, warehouse):
    warehouse.import_history(make_fact_df(spark, [fact(day) for day in range(1, 8)]))
    statuses = load(
        warehouse,
        *[line(1), line(1, order_date="junk", quantity="0")],
        *[line(2), line(2, order_date="06/02/2026")],
        *[line(3), line(3, quantity="3e9")],
        line(5, order_date="2026-06-07"),
        line(6, category=None),
    )
    assert statuses == {
        1: "ok",
        2: "refused",
        3: "refused",
        4: "no_file",
        5: "empty",
        6: "rollup_failed",
    }
    order_id_by_day = {
        day.day: order_id
        for day, order_id in collect_tuples(
            warehouse.facts.read(), "order_date", "order_id"
        )
    }
    assert order_id_by_day == {1: "o1", 2: "f1", 3: "f1", 4: "f1", 6: "o1", 7: "f1"}


def test_backfill_matches_out_of_order_single_day_runs(
    spark, warehouse, odd_dir, tmp_path
):
    raw = spark.read.parquet(f"{odd_dir}/raw_order_lines.parquet").where(
        "ds <= '2026-06-05'"
    )
    batch_outcomes = backfill(warehouse, raw)
    incremental_warehouse = Warehouse(spark, str(tmp_path / "singly"))
    incremental_outcomes = [
        backfill(incremental_warehouse, raw, june(day), june(day))[0]
        for day in (4, 2, 5, 1, 3)
    ]
    assert (
        sorted(incremental_outcomes, key=lambda outcome: outcome.ds) == batch_outcomes
    )
    assert snapshot_tables(incremental_warehouse) == snapshot_tables(warehouse)


def test_backfill_respects_date_range(spark, warehouse):
    raw = make_raw_df(spark, [line(1), line(2), line(3)])
    assert backfill(warehouse, raw, june(3), june(1)) == []
    assert [
        outcome.status for outcome in backfill(warehouse, raw, june(3), june(4))
    ] == ["ok", "no_file"]
    assert regions(warehouse.facts) == [(3, "North")]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    load(warehouse, line(1), line(2))
    before = snapshot_tables(warehouse)
    raw = make_raw_df(spark, [line(1, region="West"), line(2, region="West")])
    fails_on_second_day = F.when(
        F.dayofmonth("ds") == 2, F.raise_error("disk full")
    ).otherwise(F.col("product"))
    with pytest.raises(Exception, match="disk full"):
        load_fact(
            warehouse,
            clean_sales(raw).withColumn("product", fails_on_second_day),
            check_raw_files(raw),
        )
    assert snapshot_tables(warehouse) == before


def test_load_counts_rows_without_rereading_table(spark, warehouse, monkeypatch):
    raw = make_raw_df(
        spark,
        [line(day, order_id=f"o{n}") for day in range(1, 31) for n in range(day)] * 2,
    )
    monkeypatch.delattr(PartitionedTable, "read")
    for cleaned in (clean_sales(raw), clean_sales_with_counts(raw)):
        assert [
            outcome.rows
            for outcome in load_fact(warehouse, cleaned, check_raw_files(raw))
        ] == list(range(1, 31))


@pytest.mark.parametrize(
    "lost", ["order_id = 'o2'", "ds = '2026-06-02'", "quantity = '2'"]
)
def test_load_fails_on_row_count_mismatch(spark, warehouse, lost):
    raw = make_raw_df(spark, [line(1), line(1), line(1, order_id="o2"), line(2)])
    with pytest.raises(LoadCountError):
        load_fact(
            warehouse,
            clean_sales_with_counts(raw.where(f"NOT {lost}")),
            check_raw_files(raw),
        )
    assert warehouse.owed_refreshes.days() == {june(1), june(2)}


def test_audit_first_load_publishes_nothing_on_row_count_mismatch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), audit_first=True)
    warehouse.import_history(
        make_fact_df(spark, [fact(day, region="Old") for day in (1, 2, 3)])
    )
    raw = make_raw_df(
        spark, [line(1), line(1, order_id="o2"), line(2), line(3, quantity="0")]
    )
    files_before = list_partition_files(warehouse.facts.path)
    with pytest.raises(LoadCountError):
        load_fact(
            warehouse,
            clean_sales_with_counts(raw.where("order_id = 'o1'")),
            check_raw_files(raw),
        )
    assert list_partition_files(warehouse.open_for_writing().facts.path) == files_before

    # Day 2 is still in the staged copy that failed the audit, and the next load must not publish it.
    assert load(warehouse, line(1), line(3, quantity="0")) == {
        1: "ok",
        2: "no_file",
        3: "empty",
    }
    assert (
        regions(warehouse.facts)
        == regions(warehouse.totals)
        == [(1, "North"), (2, "Old")]
    )
    assert not warehouse.fact_rewrites.saved.partitions()


def test_import_history_never_overwrites_loaded_days(spark, warehouse):
    load(warehouse, line(1), line(2))
    warehouse.clear_day(june(2))
    warehouse.import_history(
        make_fact_df(spark, [fact(day, region="Old") for day in (1, 2, 3)])
    )
    assert regions(warehouse.facts) == [(1, "North"), (3, "Old")]
    assert collect_tuples(warehouse.read_aggregate(), "order_date") == [(june(1),)]


def test_resume_rewrites_only_outdated_days_but_repairs_all_rollups(spark, warehouse):
    lines = [line(1), line(2), line(2, region=None), line(2, region="Unknown"), line(3)]
    lines += [line(4, order_date=""), line(5, quantity="0")]
    partial_raw = make_raw_df(spark, [*lines[:3], line(4), line(5)])
    replace_fact_days(warehouse, clean_sales(partial_raw), check_raw_files(partial_raw))
    files_before = list_partition_files(warehouse.facts.path)

    days = resume_backfill(warehouse, make_raw_df(spark, lines))
    assert [(day.state, day.rows_before, day.rows_after) for day in days] == [
        ("complete", 1, 1),
        ("stale", 2, 3),
        ("missing", 0, 1),
        ("refused", 1, 1),
        ("stale", 1, 0),
    ]
    assert rewritten(files_before, warehouse.facts.path) == {
        "2026-06-02",
        "2026-06-03",
        "2026-06-05",
    }
    assert (
        regions(warehouse.daily)
        == regions(warehouse.totals)
        == sorted(set(regions(warehouse.facts)))
    )
    assert {
        day.state for day in resume_backfill(warehouse, make_raw_df(spark, lines))
    } == {"complete", "refused"}


def test_latest_valid_delivery_replaces_entire_partition(spark, warehouse, caplog):
    raw = make_raw_df(spark, [line(1), line(2), line(3)])
    load(warehouse, line(1), line(2), line(3), line(4))
    deliveries = [
        line(1, region="Second", delivered_at=datetime(2026, 6, 9)),
        line(1, region="First", delivered_at=datetime(2026, 6, 8)),
        line(1, order_date="garbled", delivered_at=datetime(2026, 6, 10)),
        line(2, unit_price=None, delivered_at=datetime(2026, 6, 8)),
    ]
    for _ in range(2):
        outcomes = apply_deliveries(
            warehouse, raw, make_df(spark, deliveries, RESENT_LINES)
        )
        assert [outcome.status for outcome in outcomes] == ["ok", "empty", "ok"]
        assert (
            regions(warehouse.facts)
            == regions(warehouse.totals)
            == [(1, "Second"), (3, "North"), (4, "North")]
        )
    assert "refused for 2026-06-01" in caplog.text


def test_out_of_order_incremental_merges_match_batch_merge(
    spark, warehouse, odd_dir, tmp_path
):
    raw = spark.read.parquet(f"{odd_dir}/raw_order_lines.parquet").where(
        "ds <= '2026-06-04'"
    )
    merge_lines(warehouse, raw)
    incremental_warehouse = Warehouse(spark, str(tmp_path / "singly"))
    for day in (2, 4, 1, 3, 2):
        merge_lines(incremental_warehouse, raw.where(F.col("ds") == june(day)))
    assert snapshot_tables(incremental_warehouse) == snapshot_tables(warehouse)
    assert row_multiset(
        incremental_warehouse.facts.read(), "line_key", "first_ds"
    ) == row_multiset(warehouse.facts.read(), "line_key", "first_ds")
    rejected = incremental_warehouse.table(
        "unmergeable_lines", REJECTED_LINES, "ds"
    ).read()
    assert set(collect_tuples(rejected, "ds", "reason")) == {(june(4), "undated")}


def test_late_lines_merge_into_loaded_day_without_duplicates(spark, warehouse):
    load(warehouse, line(1), line(1, order_id="kept"))
    late_lines = [
        line(3, order_date="2026-06-01"),
        line(3, order_date="2026-06-01", order_id="late"),
    ]
    assert merge_lines(warehouse, make_raw_df(spark, late_lines)) == [june(1)]
    assert sorted(collect_tuples(warehouse.facts.read(), "order_id")) == [
        ("kept",),
        ("late",),
        ("o1",),
    ]
    assert collect_tuples(warehouse.totals.read(), "orders") == [(3,)]


def test_removing_duplicate_loads_rewrites_only_affected_partitions(spark, warehouse):
    reloaded_at = datetime(2026, 7, 1)
    history = [
        fact(1),
        fact(1),
        fact(1, loaded_at=reloaded_at),
        fact(1, loaded_at=None),
        fact(2),
        fact(2),
    ]
    warehouse.import_history(make_fact_df(spark, history))
    files_before = list_partition_files(warehouse.facts.path)
    assert repairs.drop_later_loads(warehouse) == [june(1)]
    assert rewritten(files_before, warehouse.facts.path) == {"2026-06-01"}
    assert (
        collect_tuples(warehouse.daily.read(), "orders")
        == collect_tuples(warehouse.totals.read(), "orders")
        == [(2,)]
    )
    assert repairs.drop_later_loads(warehouse) == []


def test_high_value_flag_backfill_is_idempotent(spark, warehouse):
    warehouse.import_history(
        make_fact_df(
            spark, [fact(1, revenue=amount) for amount in (1000, "1000.01", None)]
        )
    )
    load(warehouse, line(2, unit_price="900"))
    before = snapshot_tables(warehouse)
    assert repairs.add_high_value_flag(warehouse) == [june(1)]
    assert repairs.add_high_value_flag(warehouse) == []
    assert snapshot_tables(warehouse) == before
    flags = dict(collect_tuples(warehouse.facts.read(), "revenue", "is_high_value"))
    assert flags == {1000: False, Decimal("1000.01"): True, None: False, 1800: True}


def test_only_days_with_new_rows_are_refreshed(spark, warehouse):
    since = datetime(2026, 7, 1)
    existing_rows = [fact(1), fact(2), fact(3, loaded_at=None)]
    rollups.refresh_daily_aggregate(warehouse, make_fact_df(spark, existing_rows))
    files_before = list_partition_files(warehouse.daily.path)
    facts = make_fact_df(
        spark,
        [
            *existing_rows,
            fact(1, loaded_at=since),
            fact(2, loaded_at=since, region=None),
        ],
    )
    result = rollups.refresh_days_loaded_since(warehouse, facts, since)
    assert (result.refreshed, result.failed) == ([june(1)], [june(2)])
    assert rewritten(files_before, warehouse.daily.path) == {"2026-06-01"}
    assert dict(collect_tuples(warehouse.daily.read(), "order_date", "orders")) == {
        june(1): 2,
        june(2): 1,
        june(3): 1,
    }


def test_monthly_refresh_overwrites_entire_months(spark, warehouse):
    may_fact = fact(june(1).replace(month=5))
    monthly = rollups.refresh_monthly_rollup(
        warehouse, make_fact_df(spark, [may_fact, fact(1, region="Gone")])
    )
    files_before = list_partition_files(monthly.path)
    rollups.refresh_monthly_rollup(
        warehouse, make_fact_df(spark, [may_fact, fact(1), fact(9)]), [june(9)]
    )
    assert rewritten(files_before, monthly.path) == {"2026-06-01"}
    assert sorted(collect_tuples(monthly.read(), "region", "days")) == [
        ("North", 1),
        ("North", 2),
    ]


def test_corrected_file_clears_its_quarantined_lines(spark, tmp_path):
    add_parquet_file(
        tmp_path / "first",
        "raw_order_lines",
        [line(1, quantity=""), line(2, quantity="")],
    )
    add_parquet_file(tmp_path / "fixed", "raw_order_lines", [line(1)])
    for subdir in ("first", "fixed"):
        intake.quarantine_rejected_lines(
            spark, str(tmp_path / subdir), str(tmp_path / "out")
        )
    quarantine = Warehouse(spark, str(tmp_path / "out")).table(
        "rejected_lines", REJECTED_LINES, "ds"
    )
    assert collect_tuples(quarantine.read(), "ds", "quantity", "reason") == [
        (june(2), "", "bad_quantity")
    ]


def test_reports_on_empty_warehouse(spark, warehouse):
    warehouse.create_tables()
    with pytest.raises(EmptyRollupError):
        reports.write_standard_report(
            warehouse, warehouse.daily.read(), warehouse.facts.read()
        )
    assert reports.adhoc_report(spark, warehouse.location).isEmpty()


def test_adhoc_report_reads_stored_rollup(spark, warehouse):
    load(warehouse, line(1, unit_price="-617.25"))
    warehouse.import_history(make_fact_df(spark, [fact(2)]))
    total = reports.adhoc_report(spark, warehouse.location).where("section = 'total'")
    assert collect_tuples(total, "label", "days") == [("-1,234.50", 1)]


def test_sql_on_catalog_tables_reflects_each_load(spark, warehouse):
    count_query = """
        SELECT (SELECT count(*) FROM fact_sales), (SELECT sum(orders) FROM agg_daily_sales), count(*)
        FROM total_daily_sales
    """
    assert collect_tuples(warehouse.sql(count_query)) == [(0, None, 0)]
    load(warehouse, line(1), line(2))
    assert collect_tuples(warehouse.sql(count_query)) == [(2, 2, 2)]
    load(warehouse, line(1, quantity="0"), line(2), line(2, order_id="o2"))
    assert collect_tuples(warehouse.sql(count_query)) == [(2, 2, 1)]
    assert spark.catalog.currentDatabase() == "default"


def test_sql_after_single_day_load_registers_and_analyzes_only_that_partition(
    spark, warehouse, monkeypatch
):
    def capture_ddl_and_check_size():
        statements.clear()
        df = warehouse.sql("SELECT * FROM fact_sales", "measured_shop")
        size_in_bytes = int(
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert size_in_bytes == sum(
            stats.bytes for stats in compaction.get_file_stats(warehouse.facts).values()
        )
        return [
            sql.partition("`fact_sales` ")[2]
            for sql in statements
            if "PARTITION (" in sql or "ANALYZE" in sql
        ]

    original_sql, statements = spark.sql, []
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    warehouse.import_history(make_fact_df(spark, [fact(day) for day in range(1, 21)]))
    assert len(capture_ddl_and_check_size()) == 2 and capture_ddl_and_check_size() == []
    load(warehouse, line(21))
    partition_spec = "PARTITION (order_date = '2026-06-21')"
    add_partition = f"ADD IF NOT EXISTS {partition_spec} LOCATION '{warehouse.facts.folder(june(21))}'"
    assert capture_ddl_and_check_size() == [
        add_partition,
        f"{partition_spec} COMPUTE STATISTICS NOSCAN",
    ]
    load(warehouse, *[line(21, order_id=f"o{i}") for i in range(99)])
    assert capture_ddl_and_check_size() == [
        f"{partition_spec} COMPUTE STATISTICS NOSCAN",
        "COMPUTE STATISTICS NOSCAN",
    ]


def test_catalog_table_with_old_schema_gains_high_value_column(spark, warehouse):
    load(warehouse, line(unit_price="900"))
    spark.sql(f"CREATE DATABASE older_shop LOCATION '{warehouse.location}'")
    spark.sql(
        "CREATE TABLE older_shop.fact_sales (order_id STRING, order_date DATE) USING parquet "
        f"PARTITIONED BY (order_date) LOCATION '{warehouse.facts.path}'"
    )
    assert collect_tuples(
        warehouse.sql("SELECT order_id, is_high_value FROM fact_sales", "older_shop")
    ) == [("o1", True)]


def test_key_constraint_violations_raise(spark, warehouse, tmp_path):
    add_parquet_file(tmp_path / "undated", "fact_sales", [fact(order_date=None)])
    with pytest.raises(ConstraintError, match="fact_sales"):
        check_rollup_keys(spark, str(tmp_path / "undated"))
    load(warehouse, line())
    assert check_rollup_keys(spark, warehouse.location).isEmpty()
    warehouse.totals.write(warehouse.totals.read().union(warehouse.totals.read()))
    with pytest.raises(ConstraintError, match="total_daily_sales"):
        check_rollup_keys(spark, warehouse.location)


def test_reconciliation_detects_stale_rollup_partition(spark, warehouse):
    load(warehouse, line(1), line(2))
    updated_raw = make_raw_df(spark, [line(2, category="Toys", quantity="3")])
    load_fact(warehouse, clean_sales(updated_raw), check_raw_files(updated_raw))
    assert sorted(collect_tuples(reconcile_rollups(spark, warehouse.location))) == [
        ("agg_daily_sales", june(2), 2, 0, 10),
        ("total_daily_sales", june(2), 1, 0, 10),
    ]
    rollups.refresh_rollups(warehouse)
    assert reconcile_rollups(spark, warehouse.location).isEmpty()
