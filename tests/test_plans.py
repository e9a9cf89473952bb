"""Tests for cluster resource usage: scan pruning, shuffle and broadcast sizes, and shared scratch storage."""

from pathlib import Path

import pytest

from tests.support import executed_plan, fact, make_fact_df, june
from tillbook.audits.sampling import draw_stratified_sample
from tillbook.operators import reports, rollups
from tillbook.operators.joins import broadcast_if_small
from tillbook.session import overridden
from tillbook.sources import files, scratch
from tillbook.sources.tables import read_facts


def test_single_day_read_uses_partition_pruning(spark, warehouse):
    warehouse.import_history(make_fact_df(spark, [fact(day) for day in (1, 2, 3)]))
    (file,) = warehouse.facts.read([june(2)]).inputFiles()
    assert Path(file).parent.name == "order_date=2026-06-02"
    plan = executed_plan(
        rollups.select_day(read_facts(spark, warehouse.location), june(2))
    )
    assert (
        "DataFilters: []" in plan and "PartitionFilters: [isnotnull(order_date" in plan
    )


def test_top_products_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = executed_plan(reports.top_products_by_quantity(read_facts(spark, small_dir)))
    assert "ReadSchema: struct<product:string,quantity:int>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    with allow_core_confs, overridden(spark, {"spark.checkpoint.dir": tmp_path}):
        (file,) = scratch.materialize(spark.range(5, numPartitions=1)).inputFiles()
    assert str(tmp_path) in file


def test_checkpoint_dir_is_required_except_in_local_mode(spark, monkeypatch):
    sc, checkpoint_dirs = spark.sparkContext, []
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        sc, "getCheckpointDir", lambda: checkpoint_dirs[0] if checkpoint_dirs else None
    )
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(sc, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
    monkeypatch.setattr(sc, "master", "local[2]")
    assert (
        scratch.get_scratch_root(spark)
        == scratch.get_scratch_root(spark)
        == checkpoint_dirs[0]
    )


def test_overridden_config_is_restored_after_exception(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(ZeroDivisionError), overridden(
        spark, {existing_key: 3, unset_key: 1}
    ):
        raise ZeroDivisionError
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_checkpoint_keeps_only_latest_iteration_and_cleanup_rejects_other_folders(
    spark, tmp_path
):
    checkpoint = scratch.IterationCheckpoint()
    (first_file,) = checkpoint.advance(spark.range(5, numPartitions=1)).inputFiles()
    assert checkpoint.advance(spark.range(3)).count() == 3 and not files.exists(
        spark, first_file
    )
    with pytest.raises(ValueError):
        files.remove_session_folder(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("value", ["repeat('x', 2000)", "array_repeat(id, 1000)"])
def test_broadcast_respects_byte_and_row_limits(spark, value):
    wide_df = spark.range(10).selectExpr(
        "id", f"{value} AS wide", "string(null) AS unknown"
    )
    assert (
        broadcast_if_small(wide_df, max_bytes=15_000) is wide_df
        and broadcast_if_small(wide_df, max_rows=9) is wide_df
    )
    assert broadcast_if_small(wide_df, max_bytes=25_000) is not wide_df


def test_stratified_sample_shuffles_only_candidate_rows(spark):
    facts_df = make_fact_df(
        spark, [fact(order_id=f"o{index}") for index in range(20_000)]
    )
    sample_df = draw_stratified_sample(scratch.materialize(facts_df))
    assert len(sample_df.collect()) == 200
    assert (
        200
        <= max(shuffle_row_counts(sample_df._jdf.queryExecution().executedPlan()))
        < 1000
    )


def shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in a plan that has already been executed."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from shuffle_row_counts(
            node.executedPlan() if node_type == "AdaptiveSparkPlanExec" else node.plan()
        )
    if node_type == "ShuffleExchangeExec":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for child_index in range(node.children().size()):
        yield from shuffle_row_counts(node.children().apply(child_index))
