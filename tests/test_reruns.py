"""Tests for how a persistent warehouse handles malformed files, job reruns and changed input."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    add_parquet_file,
    row_multiset,
    fact,
    make_fact_df,
    june,
    write_landing_file,
    line,
    make_raw_df,
    record,
    rewritten,
    collect_stage_metrics,
    list_partition_files,
    collect_tuples,
)
from tillbook.errors import DataQualityError
from tillbook.jobs import discover_jobs
from tillbook.plans import compaction, refused, repairs, reports, rollups
from tillbook.plans.backfill import backfill
from tillbook.plans.corrections import merge_lines
from tillbook.plans.daily import load_new_days, run_day, run_days
from tillbook.plans.outcomes import get_latest_load_results
from tillbook.schemas import CATALOG
from tillbook.session import overridden
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.warehouse import Warehouse


def sales_partition_files(warehouse, day):
    return [
        list_partition_files(table.path)[str(day)]
        for table in (warehouse.facts, warehouse.daily, warehouse.totals)
    ]


@pytest.mark.parametrize(
    ("name", "multi_line"),
    [("sales_{}.csv", True), ("sales_{}.csv", False), ("ds={}/second.csv", True)],
)
def test_malformed_file_leaves_partition_unchanged_but_short_records_load(
    spark, tmp_path, name, multi_line
):
    warehouse = Warehouse(spark, str(tmp_path), multi_line)
    days = [june(day) for day in (1, 2, 3, 4)]
    warehouse.landing.write(
        make_raw_df(
            spark, [line(day, order_id=f"o{n}") for day in (1, 2, 3) for n in range(3)]
        )
    )
    run_days(warehouse, days[:3])
    files_before = [sales_partition_files(warehouse, day) for day in days[:3]]
    # These files are corrupted on purpose.
    write_landing_file(
        warehouse, name.format(june(1)), record(1), record(2, name='"Bo'), record(3)
    )
    write_landing_file(
        warehouse, name.format(june(2)), record(1, 2), record(2, 2, price="1,50")
    )
    write_landing_file(
        warehouse, name.format(june(3)), record(1, 3), record(2, 3) + ","
    )
    write_landing_file(
        warehouse,
        name.format(june(4)),
        record(1, 4).removesuffix(",0"),
        record(2, 4, name='"Lee, ""Bo"""'),
    )
    loads = run_days(warehouse, days)
    assert [(load.status, load.rows) for load in loads] == [("broken", 0)] * 3 + [
        ("ok", 2)
    ]
    assert [load.file.reason.split()[0] for load in loads[:3]] == [
        "open_quote",
        "long_record",
        "long_record",
    ]
    assert [sales_partition_files(warehouse, day) for day in days[:3]] == files_before
    assert get_latest_load_results(warehouse) == loads
    with pytest.raises(DataQualityError, match="open_quote"):
        loads[0].raise_for_status()


def test_embedded_newline_fails_only_when_multi_line_is_disabled(spark, tmp_path):
    for multi_line, status in ((False, "broken"), (True, "ok")):
        warehouse = Warehouse(spark, str(tmp_path), multi_line)
        write_landing_file(
            warehouse, "sales_2026-06-01.csv", record(1, name='"two\n,,,,,,,,,,,lines"')
        )
        assert run_day(warehouse, june(1)).status == status


def test_latest_delivery_is_read_regardless_of_layout(spark, warehouse):
    def read_landed_order_ids():
        return collect_tuples(warehouse.landing.read().lines, "order_id")

    write_landing_file(warehouse, "sales_2026-06-01.csv", record(1))
    warehouse.landing.write(make_raw_df(spark, [line(order_id="o2")]))
    assert read_landed_order_ids() == [("o2",)]
    write_landing_file(warehouse, "sales_2026-06-01.csv", record(3))
    write_landing_file(
        warehouse, "ds=2026-06-01/landed_at=20200101T000000/old.csv", record(4)
    )
    assert read_landed_order_ids() == [("o3",)]
    write_landing_file(
        warehouse, "ds=2026-06-01/landed_at=unreadable/new.csv", record(5)
    )
    assert read_landed_order_ids() == [("o5",)]
    write_landing_file(
        warehouse, "ds=2026-06-01/landed_at=99990101T000000/new.csv", record(6)
    )
    assert read_landed_order_ids() == [("o6",)]


def test_overwritten_file_or_added_part_file_triggers_reload(warehouse):
    write_landing_file(warehouse, "sales_2026-06-01.csv", record(1))
    write_landing_file(
        warehouse, "ds=2026-06-02/landed_at=20260603T050000/a.csv", record(1, 2)
    )
    assert [load.rows for load in load_new_days(warehouse)] == [1, 1]
    write_landing_file(
        warehouse, "sales_2026-06-01.csv", record(1), record(2), record(3)
    )
    write_landing_file(
        warehouse,
        "ds=2026-06-02/landed_at=20260603T050000/b.csv",
        record(1, 2),
        record(2, 2),
    )
    assert [load.rows for load in load_new_days(warehouse)] == [3, 2]
    assert load_new_days(warehouse) == []


@pytest.mark.parametrize("imported", [False, True])
@pytest.mark.parametrize(
    "regions", [(None, None, "Unknown"), ("Unknown", None, "Unknown")]
)
def test_merge_does_not_deduplicate_lines_equal_only_after_cleaning(
    spark, warehouse, imported, regions
):
    if imported:
        stored_row = fact(
            order_id="o1", region="Unknown", quantity=2, unit_price=10, revenue=20
        )
        warehouse.import_history(make_fact_df(spark, [stored_row, stored_row]))
    else:
        backfill(
            warehouse, make_raw_df(spark, [line(region=None), line(region="Unknown")])
        )
    for region in regions:
        merge_lines(warehouse, make_raw_df(spark, [line(region=region, ds=june(2))]))
        assert collect_tuples(warehouse.daily.read(), "orders") == [(2,)]


WRITING_JOBS = """backfill_date_range resume_interrupted_backfill reload_corrected_days daily_sales_run load_fact_table
clean_order_lines quarantine_rejected_lines export_raw_day_files rebuild_daily_rollup rebuild_region_totals
monthly_rollup standard_report customer_summary approx_distinct_customers seed_date_range""".split()


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_on_changed_input_matches_fresh_run(spark, tmp_path, name):
    old_input, new_input, warehouse_dir = (
        tmp_path / folder for folder in ("earlier", "later", "kept")
    )
    old_facts = [fact(date(2026, 5, 1)), fact(date(2026, 5, 2), customer_id=2)]
    new_facts = (
        [old_facts[0], {**old_facts[1], "region": None}]
        if name.startswith(("rebuild", "standard"))
        else old_facts
    )
    for folder, raw_rows, fact_rows in (
        (
            old_input,
            [line(1), line(1, order_id="o2", quantity="0"), line(2)],
            old_facts,
        ),
        (
            new_input,
            [line(1, region="South"), line(1, order_id="o3"), line(2, unit_price=None)],
            new_facts,
        ),
    ):
        add_parquet_file(folder, "raw_order_lines", raw_rows)
        add_parquet_file(folder, "fact_sales", fact_rows)
        add_parquet_file(folder, "resent_order_lines", [])
        add_parquet_file(
            folder, "product_catalog", [{"product": folder.name, "category": "Home"}]
        )
    job = discover_jobs()[name]
    write_landing_file(
        Warehouse(spark, str(warehouse_dir)), "sales_2026-06-01.csv", record(9)
    )
    job(spark, str(old_input), location=str(warehouse_dir))
    rerun_df = job(spark, str(new_input), location=str(warehouse_dir))
    fresh_df = job(spark, str(new_input))
    assert row_multiset(rerun_df.drop("state", "rows_before")) == row_multiset(
        fresh_df.drop("state", "rows_before")
    )


def test_report_reads_only_changed_fact_partitions(spark, warehouse):
    may_first = date(2026, 5, 1)
    warehouse.import_history(
        make_fact_df(
            spark,
            [fact(may_first, product="Mug", quantity=7), fact(1), fact(2), fact(3)],
        )
    )
    table_path = Path(warehouse.path("daily_product_sales").removeprefix("file:"))
    rollups.refresh_product_units(warehouse)
    files_before = list_partition_files(str(table_path))
    # Corrupt the unchanged partitions so that rereading them would fail the run.
    for day in (may_first, june(3)):
        for file in Path(
            warehouse.facts.path.removeprefix("file:"), f"order_date={day}"
        ).glob("*.parquet"):
            file.write_bytes(b"spoilt")
    warehouse.clear_day(june(2))
    warehouse.landing.write(make_raw_df(spark, [line(1, quantity="9")]))
    run_day(warehouse, june(1))
    assert sorted(
        collect_tuples(warehouse.reports.read(["top_products"]), "label", "value")
    ) == [("Lamp", 10), ("Mug", 7)]
    assert rewritten(files_before, str(table_path)) == {"2026-06-01"}


def test_product_units_lists_only_partitions_changed_by_jobs_unless_full_refresh(
    spark, warehouse, monkeypatch
):
    def refresh_units(**options):
        listed_days.clear()
        return dict(
            collect_tuples(
                rollups.refresh_product_units(warehouse, **options),
                "order_date",
                "quantity",
            )
        )

    def spy_read(table, days=None):
        if table.name == "fact_sales":
            listed_days.update(table.partitions() if days is None else days)
        return original_read(table, days)

    original_read = PartitionedTable.read
    listed_days = set()
    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    warehouse.import_history(
        make_fact_df(spark, [fact(1), fact(1, loaded_at=None), fact(2)])
    )
    assert refresh_units() == {june(1): 2, june(2): 1}
    repairs.drop_later_loads(warehouse.import_history(make_fact_df(spark, [fact(3)])))
    assert refresh_units() == {june(1): 1, june(2): 1, june(3): 1} and listed_days == {
        june(1),
        june(3),
    }
    warehouse.facts.write(make_fact_df(spark, [fact(2, quantity=8)]))
    assert refresh_units()[june(2)] == 1 and not listed_days
    assert refresh_units(every_day=True)[june(2)] == 8


def test_sql_reads_exported_facts_in_place(spark, tmp_path):
    add_parquet_file(tmp_path, "fact_sales", [fact(1), fact(2)])
    result_df = reports.sql_region_revenue(spark, str(tmp_path))
    assert collect_tuples(result_df) == [("North", 10)]
    assert all(str(tmp_path) in file for file in result_df.inputFiles())


def test_replacing_partitions_evaluates_new_rows_once(spark, warehouse):
    warehouse.import_history(make_fact_df(spark, [fact(1), fact(2)]))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda day: call_count.add(1) or day, "date")
    warehouse.facts.replace(
        make_fact_df(spark, [fact(1)]).withColumn(
            "order_date", counting_udf("order_date")
        )
    )
    assert call_count.value == 1 and collect_tuples(
        warehouse.facts.read(), "order_date"
    ) == [(june(1),)]


@pytest.fixture
def scattered(spark, warehouse):
    """Return a warehouse with a large and a small partition of three files each, plus a single-file partition."""
    warehouse.import_history(make_fact_df(spark, [fact(3)]))
    for batch in range(3):
        large_day_rows = [
            fact(1, order_id=f"{(batch + 3 * n) * 7919**5:x}") for n in range(1500)
        ]
        warehouse.facts.append(
            make_fact_df(
                spark,
                [
                    *large_day_rows,
                    fact(2, region=None),
                    fact(2, loaded_at=None, region=" "),
                ],
            )
        )
    return warehouse


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(scattered):
    rows_before = row_multiset(scattered.facts.read())
    files_before = list_partition_files(scattered.facts.path)
    target_bytes = compaction.get_file_stats(scattered.facts)[june(1)].bytes * 6 // 10
    report = compaction.compact_facts(scattered, target_bytes)
    assert [(day.before.files, day.after.files) for day in report] == [
        (3, 2),
        (3, 1),
        (1, 1),
    ]
    assert rewritten(files_before, scattered.facts.path) == {"2026-06-01", "2026-06-02"}
    assert row_multiset(scattered.facts.read()) == rows_before
    files_before = list_partition_files(scattered.facts.path)
    assert all(
        day.before == day.after
        for day in compaction.compact_facts(scattered, target_bytes)
    )
    assert not rewritten(files_before, scattered.facts.path)


def test_compaction_rejects_invalid_copy_and_recovers_partition_lost_mid_commit(
    scattered, monkeypatch
):
    def fail_mid_commit(*_):
        shutil.rmtree(
            Path(scattered.facts.path.removeprefix("file:"), "order_date=2026-06-01")
        )
        raise InterruptedError

    rows_before = row_multiset(scattered.facts.read())
    for function_name, faulty_stub, expected_error in (
        ("_dealt_out", lambda facts_df, _: facts_df.distinct(), DataQualityError),
        ("_copy_file_by_file", fail_mid_commit, InterruptedError),
    ):
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(compaction, function_name, faulty_stub)
            compaction.compact_facts(scattered)
    assert [day.after.files for day in compaction.compact_facts(scattered)] == [1, 1, 1]
    assert row_multiset(scattered.facts.read()) == rows_before


def test_compaction_terminates_when_max_records_per_file_prevents_merging(
    spark, scattered
):
    rows_before = row_multiset(scattered.facts.read())
    files_before = list_partition_files(scattered.facts.path)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": 1500}):
        report = compaction.compact_facts(scattered)
    assert [(day.before.files, day.after.files) for day in report] == [
        (3, 3),
        (3, 1),
        (1, 1),
    ]
    assert (
        rewritten(files_before, scattered.facts.path) == {"2026-06-02"}
        and row_multiset(scattered.facts.read()) == rows_before
    )


def test_compaction_scans_small_files_once(spark, scattered):
    row_count = scattered.facts.read([june(1), june(2)]).count()
    stages = collect_stage_metrics(spark, lambda: compaction.compact_facts(scattered))
    # The other two scans read the compacted files, to validate and then commit them.
    assert sum(stage.inputRecords() == row_count for stage in stages) == 3


@pytest.mark.parametrize(
    "column, wrong", [("region", "nvl(region, '')"), ("order_date", "DATE'2026-06-01'")]
)
def test_compaction_rejects_changed_value_or_partition_despite_same_row_count(
    scattered, monkeypatch, column, wrong
):
    files_before = list_partition_files(scattered.facts.path)
    monkeypatch.setattr(
        compaction,
        "_dealt_out",
        lambda facts_df, _: facts_df.withColumn(column, F.expr(wrong)),
    )
    with pytest.raises(DataQualityError):
        compaction.compact_facts(scattered)
    assert not rewritten(files_before, scattered.facts.path)


def test_compaction_accepts_valid_copy_when_observed_metrics_are_double_counted(
    scattered, monkeypatch
):
    rows_before = row_multiset(scattered.facts.read())
    original_get = Observation.get.fget
    monkeypatch.setattr(
        Observation,
        "get",
        property(
            lambda self: {name: 2 * value for name, value in original_get(self).items()}
        ),
    )
    assert [day.after.files for day in compaction.compact_facts(scattered)] == [1, 1, 1]
    assert row_multiset(scattered.facts.read()) == rows_before


def test_compaction_merges_empty_files(spark, warehouse):
    for _ in range(2):
        make_fact_df(spark, []).drop("order_date").write.parquet(
            warehouse.facts.folder(june(1)), mode="append"
        )
    assert [
        (day.before.files, day.after.files)
        for day in compaction.compact_facts(warehouse)
    ] == [(2, 1)]
    assert warehouse.facts.read().isEmpty()


def test_merging_restated_line_again_does_not_duplicate_or_revert_it(spark, warehouse):
    raw_df = make_raw_df(spark, [line(category="Toys", ds=june(3))])
    merge_lines(warehouse, raw_df)
    repairs.restate_categories(
        warehouse, create_local_dataframe(spark, [("Lamp", "Home")], CATALOG)
    )
    merge_lines(
        warehouse, raw_df.union(make_raw_df(spark, [line(category="Toys", ds=june(2))]))
    )
    assert collect_tuples(warehouse.facts.read(), "category", "first_ds") == [
        ("Home", june(2))
    ]
    assert collect_tuples(warehouse.daily.read(), "category", "revenue") == [
        ("Home", 20)
    ]


def test_merge_matches_loaded_line_after_multiple_restatements(spark, warehouse):
    raw_df = make_raw_df(
        spark, [line(category="Toys"), line(category="Toys", order_id="o2")]
    )
    backfill(warehouse, raw_df)
    for category, order_id in (("Home", "o1"), ("Garden", "o2")):
        repairs.restate_categories(
            warehouse, create_local_dataframe(spark, [("Lamp", category)], CATALOG)
        )
        merge_lines(warehouse, raw_df.where(F.col("order_id") == order_id))
        assert collect_tuples(warehouse.totals.read(), "orders", "revenue") == [(2, 40)]
        assert collect_tuples(warehouse.daily.read(), "category", "orders") == [
            (category, 2)
        ]


def test_repairs_rejected_days_and_leaves_other_days_unchanged(spark, warehouse):
    warehouse.import_history(make_fact_df(spark, [fact(1), fact(2), fact(3)]))
    dates = [
        "06/01/2026",
        "06/01/2026",
        "01.06.2026",
        "2026-06-01",
        "6/1/2026",
        "06/01/0000",
        "02.06.2026",
    ]
    raw_df = make_raw_df(
        spark,
        [
            *(line(order_date=text) for text in dates),
            line(quantity="1e12"),
            line(2, order_date="x"),
            line(3),
        ],
    )
    for _ in range(2):
        counts_df = refused.repair_rejected_days(warehouse, raw_df)
        assert sorted(collect_tuples(counts_df)) == [
            (june(1), 2, 1, 1, 3, 2),
            (june(2), 1, 0, 0, 0, 0),
        ]
        assert row_multiset(warehouse.facts.read(), "order_id") == {
            ("o1",): 3,
            ("f1",): 2,
        }
        assert (
            warehouse.table("unrepaired_lines", refused.UNREPAIRED_LINES, "ds")
            .read()
            .count()
            == 5
        )
    assert (
        collect_tuples(warehouse.daily.read(), "orders")
        == collect_tuples(warehouse.totals.read(), "orders")
        == [(3,)]
    )


def test_restatement_rewrites_only_changed_partitions_and_records_old_values(
    spark, warehouse
):
    loaded_at = datetime(2020, 1, 1)
    rows = [
        fact(1, category="Toys", loaded_at=loaded_at),
        fact(2),
        fact(3, product="lamp", category=None, region=None),
    ]
    warehouse.import_history(make_fact_df(spark, rows))
    rollups.refresh_rollups(warehouse)
    catalog_df = create_local_dataframe(spark, [("Lamp", "Home")], CATALOG)
    files_before = list_partition_files(warehouse.facts.path)
    repairs.restate_categories(warehouse, catalog_df)
    assert repairs.restate_categories(warehouse, catalog_df).isEmpty()
    assert rewritten(files_before, warehouse.facts.path) == {"2026-06-01", "2026-06-03"}
    assert collect_tuples(warehouse.facts.read([june(1)]), "loaded_at") == [
        (loaded_at,)
    ]
    assert row_multiset(warehouse.daily.read(), "region", "category") == {
        ("North", "Home"): 2,
        ("Unknown", "Unknown"): 1,
    }
    audit_rows = row_multiset(
        spark.read.parquet(warehouse.path("restated_lines")),
        "old_region",
        "old_category",
        "category",
    )
    assert audit_rows == {("North", "Toys", "Home"): 1, (None, None, "Unknown"): 1}
