"""Readers and writers on small files the tests write themselves."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from cairn.sinks.tables import drop_table, ensure_database, publish_external_table, publish_managed_table
from cairn.sources import catalog, generated
from cairn.sources.jdbc import read_jdbc


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _png(width: int, height: int, color_type: int, channels: int) -> bytes:
    raw = b"".join(b"\x00" + bytes([(x * 37 + y) % 256 for x in range(width * channels)]) for y in range(height))

    def chunk(tag: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _frame_tree(root: str) -> dict[str, bytes]:
    tree = {
        "frames/label=0/cam01/grey.png": _png(4, 3, 0, 1),
        "frames/label=1/cam02/rgb.png": _png(5, 2, 2, 3),
        "frames/label=1/cam02/night/extra/rgba.png": _png(6, 7, 6, 4),
        # Made up for the test: a truncated image and a text decoy.
        "frames/label=0/cam03/broken.png": _png(8, 8, 2, 3)[:40],
        "frames/label=0/cam03/notes.txt": b"not an image",
    }
    for rel, content in tree.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(content)
    return tree


def test_managed_and_external_tables(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    ensure_database(spark, "cairn_test_db", f"{scratch}/db")
    ensure_database(spark, "cairn_test_db", f"{scratch}/other")
    for _ in range(2):
        publish_managed_table(df, "cairn_test_db.t")
        assert catalog.read_table(spark, "cairn_test_db.t").count() == 2
    publish_external_table(df, "cairn_test_ext", f"{scratch}/ext")
    assert catalog.read_table(spark, "cairn_test_ext").count() == 2
    drop_table(spark, "cairn_test_ext")
    assert not spark.catalog.tableExists("cairn_test_ext")
    assert spark.read.parquet(f"{scratch}/ext").count() == 2


def test_session_view_fails_when_taken_and_is_dropped_after(spark):
    df = spark.range(3)
    with catalog.session_view(df, "cairn_view") as name:
        result = spark.sql(f"SELECT sum(id) FROM {name}")
        with pytest.raises(Exception):
            with catalog.session_view(df, "cairn_view"):
                pass
    assert result.collect()[0][0] == 3
    assert not spark.catalog.tableExists("cairn_view")


def test_global_view_is_seen_from_another_session(spark):
    catalog.publish_global_view(spark.range(4), "cairn_global")
    other = spark.newSession()
    assert catalog.read_global_view(other, "cairn_global").count() == 4
    with pytest.raises(Exception):
        other.table("cairn_global").count()


def test_seeded_accounts_are_reproducible_and_partition_independent(spark):
    a = generated.seeded_accounts(spark, 1001, 42)
    b = generated.seeded_accounts(spark, 1001, 42).repartition(7)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b and len(rows_a) == 1001
    assert [r[0] for r in rows_a] == list(range(1001))
    assert all(r[1].startswith("user-") and len(r[1]) == 10 and r[1][5:].isalnum() and r[1][5:].isascii() for r in rows_a)
    assert all(0 <= r[2] <= 999 for r in rows_a)
    assert sorted(map(tuple, generated.seeded_accounts(spark, 1001, 7).collect())) != rows_a
    assert a.where(F.col("uname").isNull() | F.col("usage").isNull()).count() == 0


def test_partitioned_jdbc_read_needs_bounds_before_connecting(spark):
    # Made up for the test: no database is contacted, the call fails on its arguments first.
    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, "jdbc:example://nowhere/db", "flight_delays", user="u", password="p", partition_column="delay")


def test_session_view_leaves_a_view_of_the_caller_alone(spark):
    from cairn.sources.catalog import session_view

    spark.range(3).createOrReplaceTempView("callers_view")
    with pytest.raises(Exception, match="callers_view"):
        with session_view(spark.range(1), "callers_view"):
            pass
    assert spark.table("callers_view").count() == 3


def test_readings_with_a_field_that_is_null_on_every_line(spark, scratch):
    from cairn.plans.devices import load_readings
    from cairn.tables import DEVICE_RECORD_SCHEMA

    record = ", ".join(f'"{name}": null' for name in DEVICE_RECORD_SCHEMA.names)
    path = _write(f"{scratch}/nulls.json", "{" + record + "}\n")
    assert [tuple(r) for r in load_readings(spark, path).collect()] == [(None,) * 15]
