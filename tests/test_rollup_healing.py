"""Test that rerunning a job interrupted between the fact and rollup writes restores consistency."""

import pytest

from tests.support import (
    add_parquet_file,
    row_multiset,
    fact,
    make_fact_df,
    june,
    write_landing_file,
    line,
    record,
    rewritten,
    list_partition_files,
    collect_tuples,
)
from tillbook.audits.facts import reconcile_rollups
from tillbook.jobs import discover_jobs
from tillbook.plans.daily import load_new_days
from tillbook.plans.rollup_repair import RollupRepairResult, repair_rollups
from tillbook.plans.rollups import refresh_rollups
from tillbook.sources.partitioned import PartitionedTable

FACT_CHANGING_JOBS = """backfill_date_range resume_interrupted_backfill reload_corrected_days merge_late_lines
daily_sales_run repair_refused_days restate_fact_categories remove_double_loads stream_new_day_files
stream_corrected_days load_from_order_tables""".split()

EXISTING_FACTS = [fact(1), fact(1, loaded_at=None), fact(2, category="Toys")]


@pytest.fixture
def filled(spark, warehouse):
    refresh_rollups(warehouse.import_history(make_fact_df(spark, EXISTING_FACTS)))
    return warehouse


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs a step and injects a failure at its first write to the named table."""

    def run_with_failure(step, table_name):
        def inject_failure(method):
            def wrapper(table, *args, **kwargs):
                if table.name == table_name:
                    raise InterruptedError("stopped here")
                return method(table, *args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped here"
        ):
            for method_name in ("write", "clear"):
                patch.setattr(
                    PartitionedTable,
                    method_name,
                    inject_failure(getattr(PartitionedTable, method_name)),
                )
            step()

    return run_with_failure


def assert_rollups_in_sync(warehouse):
    assert collect_tuples(reconcile_rollups(warehouse.spark, warehouse.location)) == []
    assert not warehouse.owed_refreshes.days()


@pytest.mark.parametrize("name", FACT_CHANGING_JOBS)
def test_rerun_restores_rollups_after_interruption(
    spark, filled, stopped, odd_dir, tmp_path, name
):
    csv_content = write_landing_file(
        filled, "sales_2026-06-09.csv", record(1)
    ).read_text()
    csv_file_row = {
        "file_id": 1,
        "ds": june(1),
        "arrived_at": fact()["loaded_at"],
        "content": csv_content,
    }
    for table, rows in {
        "fact_sales": EXISTING_FACTS,
        "raw_order_lines": [line(1, region="West"), line(2, order_date="06/02/2026")],
        "resent_order_lines": [
            line(1, region="East", delivered_at=csv_file_row["arrived_at"])
        ],
        "raw_csv_files": [csv_file_row],
        "product_catalog": [{"product": "Lamp", "category": "Home"}],
    }.items():
        add_parquet_file(tmp_path, table, rows)

    def run_job():
        data_dir = odd_dir if name == "load_from_order_tables" else str(tmp_path)
        discover_jobs()[name](spark, data_dir, location=filled.location)

    files_before = list_partition_files(filled.facts.path)
    stopped(run_job, "agg_daily_sales")
    assert rewritten(files_before, filled.facts.path) and filled.owed_refreshes.days()
    run_job()
    assert_rollups_in_sync(filled)


def test_incremental_load_without_new_days_runs_pending_refreshes(filled, stopped):
    stopped(lambda: filled.clear_day(june(2)), "total_daily_sales")
    files_before = list_partition_files(filled.totals.path)
    assert load_new_days(filled) == [] and rewritten(
        files_before, filled.totals.path
    ) == {"2026-06-02"}
    assert_rollups_in_sync(filled)


def test_repair_rewrites_only_mismatched_partitions_and_recovers_from_interruption(
    spark, filled, stopped
):
    filled.import_history(
        make_fact_df(spark, [fact(3), fact(4), fact(5, revenue=None)])
    )
    refresh_rollups(filled)
    filled.facts.write(
        make_fact_df(spark, [fact(2), fact(3, category=None, quantity=9)])
    )
    filled.facts.clear([june(4)])
    filled.daily.write(filled.daily.read([june(5)]).drop("revenue"))
    filled.totals.append(filled.totals.read([june(1)]))
    tables = (filled.facts, filled.daily, filled.totals)
    files_before = [list_partition_files(table.path) for table in tables]
    totals_before = row_multiset(filled.totals.read())

    stopped(lambda: repair_rollups(filled), "total_daily_sales")
    assert row_multiset(filled.totals.read()) == totals_before
    blocked_result = RollupRepairResult([], [], [june(3)])
    assert repair_rollups(filled) == {
        "daily": blocked_result,
        "totals": RollupRepairResult([june(1), june(3)], [june(4)], []),
    }
    assert repair_rollups(filled) == {
        "daily": blocked_result,
        "totals": RollupRepairResult([], [], []),
    }
    rewritten_days = [
        sorted(day[-1] for day in rewritten(files, table.path))
        for files, table in zip(files_before, tables)
    ]
    assert rewritten_days == [[], ["2", "4"], ["1", "3", "4"]]
    assert collect_tuples(
        reconcile_rollups(spark, filled.location), "rollup_table"
    ) == [("agg_daily_sales",)]
