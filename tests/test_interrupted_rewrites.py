"""Tests for recovery when a fact table rewrite fails mid-commit. No rows may be lost, whichever job runs next."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    row_multiset,
    fact,
    make_fact_df,
    june,
    line,
    make_raw_df,
    collect_tuples,
)
from tillbook.audits.facts import reconcile_rollups
from tillbook.errors import DataQualityError
from tillbook.plans import repairs
from tillbook.plans.backfill import backfill
from tillbook.plans.compaction import compact_facts
from tillbook.plans.corrections import merge_lines
from tillbook.plans.daily import load_new_days
from tillbook.plans.rollups import refresh_rollups
from tillbook.schemas import CATALOG
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.state import DayList

FIRST = ("f1", "Toys")
SECOND = ("f2", "Home")
OTHER_DAY = ("f3", "Home")


def restate(warehouse):
    repairs.restate_categories(
        warehouse, create_local_dataframe(warehouse.spark, [("Lamp", "Home")], CATALOG)
    )


def merge(warehouse):
    merge_lines(warehouse, make_raw_df(warehouse.spark, [line(1)]))


def read_stored_facts(warehouse):
    return sorted(collect_tuples(warehouse.facts.read(), "order_id", "category"))


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse with a clean partition and a two-file partition holding a miscategorized line loaded twice."""
    rows = [fact(1, category="Toys"), fact(1, order_id="f2"), fact(2, order_id="f3")]
    warehouse.import_history(make_fact_df(spark, rows)).facts.append(
        make_fact_df(spark, [{**rows[0], "loaded_at": None}])
    )
    refresh_rollups(warehouse)
    return warehouse


@pytest.fixture
def killed(monkeypatch):
    """Return a function that runs a job and interrupts its commit after the first day's partition is deleted."""
    original_write = PartitionedTable.write

    def failing_write(table, *args, **kwargs):
        if table.name != "fact_sales":
            return original_write(table, *args, **kwargs)
        shutil.rmtree(table.folder(june(1)).removeprefix("file:"))
        raise InterruptedError

    def run_and_interrupt(job, warehouse):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "write", failing_write)
            job(warehouse)
        assert read_stored_facts(warehouse) == [OTHER_DAY]

    return run_and_interrupt


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (repairs.drop_later_loads, [FIRST, SECOND, OTHER_DAY]),
        (repairs.add_high_value_flag, [FIRST, FIRST, SECOND, OTHER_DAY]),
        (compact_facts, [FIRST, FIRST, SECOND, OTHER_DAY]),
        (restate, [("f1", "Home"), ("f1", "Home"), SECOND, OTHER_DAY]),
        (merge, [FIRST, FIRST, SECOND, OTHER_DAY, ("o1", "Home")]),
    ],
)
def test_incremental_load_without_new_data_completes_pending_rewrite(
    spark, filled, killed, job, expected
):
    killed(job, filled)
    load_new_days(filled)
    assert read_stored_facts(filled) == expected
    assert collect_tuples(reconcile_rollups(spark, filled.location)) == []
    assert not list(
        Path(filled.fact_rewrites.saved.path.removeprefix("file:")).rglob("*.parquet")
    )


def test_staged_rows_do_not_overwrite_later_load(spark, filled, killed):
    killed(restate, filled)
    backfill(filled, make_raw_df(spark, [line(1)]))
    assert read_stored_facts(filled.open_for_writing()) == [OTHER_DAY, ("o1", "Home")]


def test_in_place_job_recovers_deleted_partition(spark, filled, killed):
    killed(repairs.add_high_value_flag, filled)
    result_df = repairs.remove_double_loads(spark, filled.location, filled.location)
    assert sorted(collect_tuples(result_df, "order_id", "category")) == [
        FIRST,
        SECOND,
        OTHER_DAY,
    ]


def test_staged_rows_never_marked_pending_are_ignored(spark, warehouse, monkeypatch):
    rewrites = warehouse.import_history(
        make_fact_df(spark, [fact(1), fact(2)])
    ).fact_rewrites
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DayList, "add")
        rewrites.rewrite(make_fact_df(spark, [fact(1, region="Stale")]))
    warehouse.open_for_writing().fact_rewrites.rewrite(
        make_fact_df(spark, [fact(2, region="West")])
    )
    assert row_multiset(warehouse.facts.read(), "order_date", "region") == {
        (june(1), "North"): 1,
        (june(2), "West"): 1,
    }


def test_pending_rewrite_blocks_new_rewrite_and_missing_staged_copy_raises(
    spark, warehouse
):
    rewrites = warehouse.import_history(make_fact_df(spark, [fact(1)])).fact_rewrites
    rewrites.pending.add([june(1)])
    with pytest.raises(RuntimeError, match="finished first"):
        rewrites.rewrite(warehouse.facts.read())
    with pytest.raises(DataQualityError, match="2026-06-01 are missing"):
        warehouse.open_for_writing()
    assert warehouse.facts.read().count() == 1
