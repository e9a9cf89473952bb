"""Tests for compressed and non-UTF-8 daily files. Names are synthetic, and files are corrupted on purpose."""

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import row_multiset, june, write_landing_file, record, collect_tuples
from tillbook import cli
from tillbook.errors import DataQualityError
from tillbook.functions.encodings import build_decoding_table, decode_bytes
from tillbook.plans.daily import load_new_days
from tillbook.schemas import FIELDS
from tillbook.session import overridden
from tillbook.sources import archives, csv_records
from tillbook.sources.landing import LandingZone, read_raw_csv
from tillbook.sources.scratch import materialize

HEADER = ",".join(FIELDS)
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def make_csv_text(*records):
    return "\n".join([HEADER, *records])


def compress_text(text, extension):
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, CODECS[extension]) as stream:
        stream.write(text.encode())
    return sink.getvalue().to_pybytes()


def read_records_and_defects(landing, folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    csv = landing.read_files(list(contents))
    return csv.records, dict(collect_tuples(landing.defects(csv, list(contents))))


def test_decode_bytes_matches_python_for_every_byte(spark):
    all_bytes = bytes(range(256))
    encodings = ["latin-1", "cp1252", "cp850", "koi8-r", "iso8859-7", "mac-roman"]
    decoded_df = spark.range(1).select(
        *[decode_bytes(F.lit(all_bytes), name).alias(name) for name in encodings]
    )
    assert collect_tuples(decoded_df) == [
        tuple(all_bytes.decode(name, "replace") for name in encodings)
    ]


@pytest.mark.parametrize(
    "name", ["utf-8", "utf-16", "shift-jis", "cp037", "base64", "unheard-of"]
)
def test_fallback_encoding_must_be_single_byte_ascii_superset(name):
    with pytest.raises(ValueError, match=name):
        build_decoding_table(name)


def test_non_utf8_file_is_rejected_without_fallback_encoding(spark, warehouse):
    names = ["Müller", "Möller", "€ Bo"]
    content = make_csv_text(*[record(1, name=name) for name in names])
    write_landing_file(warehouse, "sales_2026-06-01.csv").write_bytes(
        content.encode("cp1252")
    )
    (rejected_load,) = load_new_days(warehouse)
    assert (rejected_load.status, rejected_load.file.broken) == (
        "broken",
        "bad_encoding in sales_2026-06-01.csv",
    )
    options = ["--fallback-encoding", "cp1252", "--audit-first"]
    assert cli.main(["run", warehouse.location, "2026-06-01", *options], spark) == 0
    assert row_multiset(warehouse.facts.read(), "customer_name") == {
        (name,): 1 for name in names
    }


def test_only_records_with_undecodable_bytes_are_flagged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "_LINES_PER_STRETCH", 2)
    contents = {
        "stray.csv": make_csv_text(
            record(1), record(2, name='"a\nb\nc\né"'), record(3)
        ).encode("latin-1"),
        "cut.csv": make_csv_text(record(4), "o5,😀").encode()[:-1],
        "wide.csv": HEADER.encode("utf-16"),
        "sound.csv": make_csv_text(record(6, name="\ufffd")).encode(),
    }
    records, defects = read_records_and_defects(
        LandingZone(spark, str(tmp_path)), tmp_path, contents
    )
    assert defects == dict.fromkeys(
        ["stray.csv", "cut.csv", "wide.csv"], "bad_encoding"
    )
    assert sorted(collect_tuples(records, "order_id", "line_number", "problem")) == [
        ("o1", 2, None),
        ("o2", 3, "bad_encoding"),
        ("o3", 7, None),
        ("o4", 2, None),
        ("o5", 3, "bad_encoding"),
        ("o6", 2, None),
    ]


def test_random_utf8_and_cp1252_files_match_reference_parser(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    # The last token's cp1252 bytes are also a valid UTF-8 character, so the encoding must be detected per file.
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "a", "é", "€", "Ã©"]
    texts = [
        make_csv_text("".join(rng.choices(tokens, k=rng.randrange(30))))
        for _ in range(200)
    ]
    contents = {
        f"{index}.csv": text.encode(rng.choice(["utf-8", "cp1252"]))
        for index, text in enumerate(texts)
    }
    expected_rows, expected_statuses = Counter(), {}
    for name, content in contents.items():
        text = content.decode(
            "cp1252" if "\ufffd" in content.decode(errors="replace") else "utf-8"
        )
        expected_statuses[name], parsed = by_hand.read_csv(text)[
            0
        ], by_hand.read_csv_permissive(text)
        expected_rows.update(
            (name, *metadata, *[values.get(field) or None for field in FIELDS])
            for *metadata, values in parsed
        )

    monkeypatch.setattr(csv_records, "_LINES_PER_STRETCH", 2)
    landing = LandingZone(spark, str(tmp_path), fallback_encoding="cp1252")
    records, defects = read_records_and_defects(
        landing,
        tmp_path,
        contents | {"neither.csv": make_csv_text("\x81").encode("latin-1")},
    )
    masked_df = records.withColumns(
        {name: F.when(F.isnull("problem"), F.col(name)) for name in FIELDS}
    )
    assert (
        row_multiset(
            masked_df.where("file != 'neither.csv'"),
            "file",
            "line_number",
            "problem",
            "text",
            *FIELDS,
        )
        == expected_rows
    )
    assert dict.fromkeys(contents, "ok") | defects == expected_statuses | {
        "neither.csv": "bad_encoding"
    }


@pytest.mark.parametrize("extension", CODECS)
def test_compressed_file_is_parsed_across_multiple_partitions(
    spark, tmp_path, extension
):
    names = [f"{index}\r\n,é" for index in range(40_000)]
    path = tmp_path / f"sales_2026-06-01.csv.{extension}"
    path.write_bytes(
        compress_text(
            "\ufeff" + make_csv_text(*[record(1, name=f'"{name}"') for name in names]),
            extension,
        )
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = read_raw_csv(spark, [str(path)])
    assert row_multiset(lines_df, "ds", "customer_name") == {
        (june(1), name): 1 for name in names
    }
    assert (
        max(
            count
            for _, count in lines_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(names) / 3
    )


def test_compressed_size_does_not_affect_final_line_ending(spark, tmp_path):
    header = f"{HEADER},QWZXJKVB7391"
    texts = {
        f"{length}.csv.gz": f"{header}\r\n{'a' * length}\r\n".encode()
        for length in range(1, 40)
    }
    contents = {name: gzip.compress(text) for name, text in texts.items()}
    assert 1 in {len(texts[name]) - len(content) for name, content in contents.items()}
    records, _ = read_records_and_defects(
        LandingZone(spark, str(tmp_path)), tmp_path, contents
    )
    assert row_multiset(records, "order_id") == {
        ("a" * length,): 1 for length in range(1, 40)
    }


@pytest.mark.parametrize("extension", CODECS)
def test_truncated_or_corrupt_archive_yields_no_records(spark, tmp_path, extension):
    archive = compress_text(make_csv_text(*map(record, range(30_000))), extension)
    corrupt = {
        "half": archive[: len(archive) // 2],
        "nearly": archive[:-20],
        "plain [1]": make_csv_text(record(1)).encode(),
    }
    contents = {f"{name}.csv.{extension}": content for name, content in corrupt.items()}
    records, defects = read_records_and_defects(
        LandingZone(spark, str(tmp_path)),
        tmp_path,
        contents | {f"whole.csv.{extension}": archive},
    )
    assert (
        defects.keys() == contents.keys()
        and defects[f"nearly.csv.{extension}"] == "damaged"
    )
    assert row_multiset(records, "file") == {(f"whole.csv.{extension}",): 30_000}


def test_corrupt_archive_fails_only_its_own_day(spark, warehouse):
    write_landing_file(warehouse, "sales_2026-06-01.csv.gz").write_bytes(
        compress_text(make_csv_text(record(1)), "gz")
    )
    truncated_path = write_landing_file(warehouse, "ds=2026-06-02/a.csv.gz")
    truncated_path.write_bytes(compress_text(make_csv_text(record(2, 2)), "gz")[:-4])
    write_landing_file(warehouse, "ds=2026-06-02/b.csv", record(3, 2))
    outcomes = [(load.status, load.file.broken) for load in load_new_days(warehouse)]
    assert outcomes == [("ok", None), ("broken", "damaged in ds=2026-06-02/a.csv.gz")]
    assert collect_tuples(warehouse.facts.read(), "order_id") == [("o1",)]
    with pytest.raises(DataQualityError, match="damaged"):
        read_raw_csv(spark, [str(truncated_path)])


def test_storage_failure_is_not_treated_as_corruption(spark, tmp_path):
    def delete_then_materialize(paths):
        lines_df = spark.read.text(list(paths))
        path.unlink()
        return materialize(lines_df)

    path = tmp_path / "a.csv.gz"
    path.write_bytes(compress_text(HEADER, "gz"))
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        archives.read_skipping_corrupt_archives(
            spark, [str(path)], delete_then_materialize
        )
