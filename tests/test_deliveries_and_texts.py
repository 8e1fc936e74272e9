"""Deliveries merged into a store, and texts read as numbers, on made-up rows."""

import datetime
import os
import tempfile
from collections import Counter

import compare as C
from histolog import schema as S
from histolog.functions.codes import parse_duration_minutes
from histolog.functions.timefn import digits_to_long
from histolog.plans import translate as tr
from histolog.sources.lis import read_tables
from histolog.sources.sinks import repartition_write


def _row(case):
    return ("AO", datetime.date(2024, 1, 2), 5, case, None, None, None, None, None, 7, None)


def test_durations_are_cut_to_whole_minutes(spark):
    want = {
        "Natt 9,5 timer": 570,
        "0,9999999 timer": 59,
        "0,01666666666666666666666666666666666666666667 timer": 1,
        "0,01666666666666666666666666666666666666666666 timer": 0,
        "2 timer": 120,
        "99999999999999999999999999 timer": None,
        "Program 7": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in want], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_duration_minutes("t")).collect()} == want


def test_only_digits_are_a_number(spark):
    df = spark.createDataFrame([("123",), ("123\n",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(digits_to_long("t")).collect()] == [123, None, None, None]


def test_rebalanced_files_hold_every_row(spark):
    df = spark.range(1000).selectExpr("if(id % 3 = 0, 'AO', 'ERF') AS eventid", "id")
    path = repartition_write(df, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t"))
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == Counter(map(tuple, df.collect()))


def test_staged_rows_give_the_same_log(spark, odd_dir):
    events, access = read_tables(spark, odd_dir)
    staged, direct = (Counter(C.spark_rows(tr.translate_all(events, access, stage=s))) for s in (True, False))
    assert staged == direct and staged
