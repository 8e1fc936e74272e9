"""Raw files with TIME columns in several units, made up for these tests."""

import datetime
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from histolog import schema as S
from histolog.sources import convert

DAY = datetime.date(2024, 5, 6)
#: The same three times in each unit; the last is missing.
TIMES = {"ns": [3_600_000_000_001, 7_000_000_000, None], "us": [3_600_000_000, 7_000_000, None], "ms": [3_600_000, 7_000, None]}


def write(folder, name, unit, **columns):
    os.makedirs(folder, exist_ok=True)
    kind = {"ns": pa.time64("ns"), "us": pa.time64("us"), "ms": pa.time32("ms")}.get(unit, pa.string())
    times = TIMES.get(unit, ["3600000000000", "7x", None])
    table = {"eventtime": pa.array(times, kind), "eventdate": pa.array([DAY] * 3), "username": pa.array([1, 2, 3], pa.int64()), **columns}
    pq.write_table(pa.table(table), f"{folder}/{name}.parquet")


@pytest.fixture
def raw():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for unit in ("ns", "us", "ms"):
        write(f"{folder}/events", unit, unit, eventid=pa.array([unit] * 3))
    write(f"{folder}/access/more", "text", "text", requisitionid=pa.array([-1, None, 5], pa.int64()))
    write(f"{folder}/access", "us", "us", requisitionid=pa.array([-1, None, 5], pa.int64()))
    return folder


def test_units_change_only_the_precision(spark, raw):
    rows, expected = convert.read_time_files(spark, f"{raw}/events", S.LIS_EVENTS)
    got = Counter((r.eventid, r.eventtime, r.username, r.requisitionid) for r in rows.collect())
    assert expected == 9
    first = {"ns": 3_600_000_000_001, "us": 3_600_000_000_000, "ms": 3_600_000_000_000}
    assert got == Counter((u, t, n, None) for u in first for t, n in ((first[u], 1), (7_000_000_000, 2), (None, 3)))


def test_files_that_only_spark_can_open(spark, raw, monkeypatch):
    def closed(path):
        raise OSError(path)

    monkeypatch.setattr(convert, "_open", closed)
    assert convert.read_time_files(spark, f"{raw}/events", S.LIS_EVENTS)[1] == 9


def test_folder_without_files_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        convert.read_time_files(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), S.LIS_EVENTS)
