"""Tests for the CLI commands, following the usage shown in the README."""

from datetime import datetime

import pytest

from tests.support import add_parquet_file, fact, june, write_landing_file, line, record
from tillbook.cli import main


@pytest.fixture
def tillbook(spark, capsys):
    def run(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, capsys.readouterr().out

    return run


def test_end_to_end_from_empty_warehouse_to_report(spark, tillbook, tmp_path):
    warehouse_dir = tmp_path / "shop"
    assert tillbook("report", warehouse_dir)[0] == 1
    assert "empty" in tillbook("adhoc", warehouse_dir)[1]
    assert (
        tillbook(
            "seed", warehouse_dir / "landing", "2026-06-01", "2026-06-02", "--rows", 100
        )[0]
        == 0
    )

    exit_code, stdout = tillbook("run", warehouse_dir, "2026-06-01", "2026-06-03")
    assert (exit_code, [row.split("\t")[1] for row in stdout.splitlines()]) == (
        1,
        ["ok", "ok", "no_file"],
    )
    assert tillbook("run", warehouse_dir, "2026-06-03", "--generate", 400)[0] == 0
    assert (
        tillbook("clear", warehouse_dir, "2026-06-01")[0]
        == tillbook("refresh", warehouse_dir)[0]
        == tillbook("report", warehouse_dir)[0]
        == 0
    )
    assert "0 days" in tillbook("add-flag", warehouse_dir)[1]

    assert "top_products" in tillbook("adhoc", warehouse_dir)[1]
    assert (
        "| 2026-06-02|"
        in tillbook(
            "sql",
            warehouse_dir,
            "SELECT min(order_date) AS first_ready FROM total_daily_sales",
        )[1]
    )
    tillbook("job", "revenue_drop_gate", warehouse_dir, "--output", tmp_path / "gate")
    assert spark.read.parquet(str(tmp_path / "gate")).count() == 2


def test_lists_jobs_and_rejects_unsupported_options(tillbook, tmp_path):
    assert "stream_day_close" in tillbook("jobs")[1]
    with pytest.raises(SystemExit, match="takes no url"):
        tillbook("job", "monthly_growth", tmp_path, "--url", "jdbc:none")


def test_job_accepts_date_range_and_refresh_accepts_since_timestamp(
    spark, tillbook, tmp_path, warehouse
):
    add_parquet_file(tmp_path, "raw_order_lines", [line(1), line(2)])
    add_parquet_file(
        tmp_path,
        "fact_sales",
        [
            fact(8, loaded_at=datetime(2020, 1, 1)),
            fact(9, loaded_at=datetime(2020, 1, 2)),
        ],
    )
    tillbook(
        "job",
        "backfill_date_range",
        tmp_path,
        "--warehouse",
        warehouse.location,
        "--start",
        "2026-06-02",
    )
    assert warehouse.daily.partitions() == {june(2)}
    assert (
        tillbook("refresh", warehouse.location, "--since", "2020-01-01T12:00")[0] == 0
    )
    assert (
        warehouse.daily.partitions()
        == warehouse.totals.partitions()
        == {june(2), june(9)}
    )


def test_job_fails_when_day_loads_no_rows(tillbook, tmp_path):
    add_parquet_file(tmp_path, "raw_order_lines", [line(1), line(2, quantity="0")])
    add_parquet_file(tmp_path, "fact_sales", [fact(2)])
    assert tillbook("job", "daily_sales_run", tmp_path, "--day", "2026-06-01")[0] == 0
    assert tillbook("job", "daily_sales_run", tmp_path, "--day", "2026-06-02")[0] == 1


def test_catch_up_from_custom_landing_dir_processes_all_days_before_failing(
    tillbook, tmp_path
):
    warehouse_dir = tmp_path / "shop"
    landing_dir = tmp_path / "inbox"
    tillbook("seed", landing_dir, "2026-06-02")
    (landing_dir / "sales_2026-06-01.csv").write_text("")
    exit_code, stdout = tillbook("catch-up", warehouse_dir, "--landing", landing_dir)
    assert (exit_code, [row.split("\t")[1] for row in stdout.splitlines()]) == (
        1,
        ["broken", "ok"],
    )
    assert tillbook("catch-up", warehouse_dir, "--landing", landing_dir) == (0, "")
    assert tillbook("compact", warehouse_dir)[1].startswith("2026-06-02")


def test_rejected_file_can_be_salvaged_or_loaded_with_inferred_date_format(
    tillbook, warehouse
):
    write_landing_file(
        warehouse, "ds=2026-06-13/a.csv", record(1, sold="13/06/2026"), finished=False
    )
    assert tillbook("catch-up", warehouse.location) == (0, "")
    assert tillbook("catch-up", warehouse.location, "--no-markers") == (
        1,
        "2026-06-13\trefused\t0\n",
    )
    assert (
        "ds=2026-06-13/a.csv|    1|     0|"
        in tillbook("salvage", warehouse.location)[1]
    )
    assert tillbook(
        "run", warehouse.location, june(13), "--no-markers", "--infer-dates"
    ) == (0, "2026-06-13\tok\t1\n")
