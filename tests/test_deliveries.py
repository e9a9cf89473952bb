"""Tests for catch-up delivery selection and record salvage. Some input files are deliberately corrupted."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import row_multiset, june, write_landing_file, record, collect_tuples
from tillbook.plans import daily, salvage
from tillbook.plans.daily import load_new_days, run_day
from tillbook.sources import files
from tillbook.sources.deliveries import DeliveryCheckpoint
from tillbook.sources.landing import LandingZone
from tillbook.sources.warehouse import Warehouse


def run_catch_up(warehouse):
    return [(load.ds.day, load.status, load.rows) for load in load_new_days(warehouse)]


def test_incomplete_delivery_does_not_overwrite_partition(warehouse):
    folder = "ds=2026-06-01/landed_at=99990101T000000"
    write_landing_file(warehouse, "sales_2026-06-01.csv", record(1), record(2))
    write_landing_file(warehouse, "ds=2026-06-02/a.csv", record(1, 2), finished=False)
    assert run_catch_up(warehouse) == [(1, "ok", 2)]
    write_landing_file(warehouse, f"{folder}/a.csv", record(3), finished=False)
    assert (
        run_catch_up(warehouse) == []
        and run_day(warehouse, june(2)).status == "no_file"
    )
    write_landing_file(warehouse, f"{folder}/b.csv", record(4), record(5))
    assert run_catch_up(warehouse) == [(1, "ok", 3)]
    # A stale success marker from the previous upload must not mark re-sent part files as complete.
    write_landing_file(warehouse, f"{folder}/a.csv", finished=False)
    assert run_catch_up(warehouse) == [] and warehouse.facts.read().count() == 3
    write_landing_file(warehouse, f"{folder}/b.csv", record(6))
    assert run_catch_up(warehouse) == [(1, "ok", 1)]


@pytest.mark.parametrize("name", ["sales_2026-06-01.csv", "ds=2026-06-01/a.csv"])
def test_delivery_modified_during_read_does_not_overwrite_partition(
    warehouse, monkeypatch, name
):
    def read_with_concurrent_write(landing, names):
        csv = original_read_files(landing, names)
        write_landing_file(warehouse, name, record(3), record(4), record(5))
        return csv

    write_landing_file(warehouse, name, record(1), record(2))
    assert run_catch_up(warehouse) == [(1, "ok", 2)]
    write_landing_file(warehouse, name, record(3))
    write_landing_file(warehouse, "sales_2026-06-02.csv", record(9, 2))
    with monkeypatch.context() as patch:
        original_read_files = LandingZone.read_files
        patch.setattr(LandingZone, "read_files", read_with_concurrent_write)
        assert run_catch_up(warehouse) == [(1, "no_file", 0), (2, "ok", 1)]
    assert sorted(collect_tuples(warehouse.facts.read(), "order_id")) == [
        ("o1",),
        ("o2",),
        ("o9",),
    ]
    assert run_catch_up(warehouse) == [(1, "ok", 3)]


def test_delivery_is_deferred_until_files_match_manifest(warehouse, caplog):
    def is_deferred_with_log(expected_message):
        caplog.clear()
        return not warehouse.landing.deliveries() and expected_message in caplog.text

    first, second = (
        write_landing_file(
            warehouse, f"ds=2026-06-01/part {number}.csv", record(number)
        )
        for number in (1, 2)
    )
    content = second.read_bytes()
    manifest = first.with_name("_MANIFEST")
    manifest.write_text(
        f" {len(content)} part 1.csv\r\n {len(content)} ./part 2.csv\r\n {2 * len(content)} total\r\n"
    )
    # Simulate a copy tool that writes the success marker first, with an mtime later than any part file's.
    os.utime(first.with_name("_SUCCESS"), (time.time() + 3600,) * 2)
    second.unlink()
    assert is_deferred_with_log("part 2.csv has arrived")
    second.write_bytes(b"")
    assert is_deferred_with_log(f"{2 * len(content)} bytes, not {len(content)}")
    second.write_bytes(content[:-1])
    assert is_deferred_with_log(f"not {2 * len(content) - 1}")
    second.write_bytes(content)
    unlisted_part = write_landing_file(warehouse, "ds=2026-06-01/part 3.csv", record(3))
    assert is_deferred_with_log("lists part 3.csv")
    unlisted_part.unlink()
    first.with_name("_SUCCESS").unlink()
    assert run_catch_up(warehouse) == [(1, "ok", 2)] and run_catch_up(warehouse) == []


@pytest.mark.parametrize("manifest", ["", "a.csv", "12"])
def test_malformed_manifest_blocks_delivery(warehouse, manifest):
    write_landing_file(warehouse, "ds=2026-06-01/a.csv", record(1)).with_name(
        "_MANIFEST"
    ).write_text(manifest)
    assert not warehouse.landing.deliveries()


def test_quiet_period_applies_only_to_deliveries_without_markers(spark, tmp_path):
    def list_ready_days(markers):
        return list(
            Warehouse(
                spark, str(tmp_path), markers=markers, quiet=timedelta(hours=1)
            ).landing.deliveries()
        )

    warehouse = Warehouse(spark, str(tmp_path))
    old_mtime = time.time() - 3700
    os.utime(
        write_landing_file(warehouse, "sales_2026-06-01.csv", record(1)),
        (old_mtime, old_mtime),
    )
    write_landing_file(warehouse, "sales_2026-06-02.csv", record(1, 2))
    write_landing_file(warehouse, "ds=2026-06-03/a.csv", record(1, 3))
    assert list_ready_days(markers=True) == [june(1), june(3)] and list_ready_days(
        markers=False
    ) == [june(1)]


def test_detects_overwritten_file_with_same_mtime_or_empty_content(warehouse):
    original_mtime_ns = (
        write_landing_file(warehouse, "sales_2026-06-01.csv", record(1))
        .stat()
        .st_mtime_ns
    )
    assert run_day(warehouse, june(1)).rows == 1 and run_catch_up(warehouse) == []
    path = write_landing_file(warehouse, "sales_2026-06-01.csv", record(1), record(2))
    os.utime(path, ns=(original_mtime_ns, original_mtime_ns))
    assert run_catch_up(warehouse) == [(1, "ok", 2)]
    path.write_text("")
    assert (
        run_catch_up(warehouse) == [(1, "broken", 0)] and run_catch_up(warehouse) == []
    )


def test_interrupted_run_is_retried_unless_outcome_was_recorded(warehouse, monkeypatch):
    def interrupt_nonempty_write(_, entries):
        if entries:
            raise InterruptedError

    write_landing_file(warehouse, "sales_2026-06-01.csv", record(1))
    for target, attr_name in (
        (daily, "record_outcomes"),
        (DeliveryCheckpoint, "commit"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, attr_name, interrupt_nonempty_write)
            load_new_days(warehouse)
        assert not warehouse.handled_deliveries.signatures()
    assert run_catch_up(
        warehouse
    ) == [] and warehouse.handled_deliveries.signatures().keys() == {june(1)}


def test_checkpointed_deliveries_need_no_extra_filesystem_calls(warehouse, monkeypatch):
    for day in range(1, 31):
        write_landing_file(
            warehouse, f"ds={june(day)}/landed_at=20260701T000000/a.csv", record(1, day)
        )
    warehouse.handled_deliveries.commit(warehouse.landing.deliveries().values())
    write_landing_file(warehouse, "sales_2026-06-09.csv", record(1, 9))
    resolve, paths = files._resolve, []
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda spark, path: paths.append(path) or resolve(spark, path),
    )
    assert list(
        warehouse.landing.deliveries(handled=warehouse.handled_deliveries.signatures())
    ) == [june(9)]
    assert not any("ds=" in path for path in paths)


@pytest.mark.parametrize("keeps_checksum", [True, False])
def test_truncated_state_file_falls_back_to_previous_version(warehouse, keeps_checksum):
    pending_refreshes = warehouse.owed_refreshes
    pending_refreshes.add([june(1)])
    pending_refreshes.add([june(2)])
    latest_state_path = f"{pending_refreshes.state.path}.0.json"
    if keeps_checksum:
        Path(latest_state_path.removeprefix("file:")).write_text('[2, ["2026-')
    else:
        files.write_text(warehouse.spark, latest_state_path, '[2, ["2026-')
    assert pending_refreshes.days() == {june(1)}
    pending_refreshes.add([june(3)])
    assert pending_refreshes.days() == {june(1), june(3)}


def test_salvage_keeps_valid_records_reports_malformed_ones_and_overwrites_per_file(
    warehouse,
):
    malformed = [record(2, price="1,5"), record(4, name='"Bo')]
    valid = [record(1, name='"two\nlines"'), record(5, name="NA")]
    write_landing_file(
        warehouse,
        "ds=2026-06-01/a.csv",
        valid[0],
        malformed[0],
        "",
        malformed[1],
        valid[1],
    )
    file_to_delete = write_landing_file(warehouse, "sales_2026-06-01.csv", record(6))
    write_landing_file(warehouse, "ds=2026-06-02/none.csv", finished=False).write_text(
        ""
    )
    write_landing_file(warehouse, "sales_2026-06-03.csv").write_text("id,price\n7,5")
    assert sorted(collect_tuples(salvage.salvage_landed_files(warehouse))) == [
        (june(1), "ds=2026-06-01/a.csv", 2, 2),
        (june(1), "sales_2026-06-01.csv", 1, 0),
        (june(2), "ds=2026-06-02/none.csv", 0, 0),
        (june(3), "sales_2026-06-03.csv", 0, 1),
    ]
    assert sorted(
        collect_tuples(
            salvage.faulty_records(warehouse).read(), "line_number", "problem", "text"
        )
    ) == [
        (2, "bad_header", "7,5"),
        (4, "long_record", malformed[0]),
        (6, "open_quote", malformed[1]),
    ]
    lines = salvage.salvaged_lines(warehouse)
    assert row_multiset(lines.read(), "line_number", "customer_name") == {
        (2, "two\nlines"): 1,
        (7, None): 1,
        (2, "Bo"): 1,
    }
    assert not warehouse.facts.partitions() and list(
        warehouse.landing.read().broken
    ) == [june(3)]

    file_to_delete.unlink()
    write_landing_file(warehouse, "ds=2026-06-01/a.csv", record(8))
    assert collect_tuples(salvage.salvage_landed_files(warehouse, [june(1)])) == [
        (june(1), "ds=2026-06-01/a.csv", 1, 0)
    ]
    assert sorted(collect_tuples(lines.read(), "order_id")) == [("o6",), ("o8",)]
    assert collect_tuples(salvage.faulty_records(warehouse).read(), "ds") == [
        (june(3),)
    ]


def test_empty_landing_zone_has_nothing_to_load_or_salvage(warehouse):
    assert (
        run_catch_up(warehouse) == []
        and salvage.salvage_landed_files(warehouse).isEmpty()
    )
