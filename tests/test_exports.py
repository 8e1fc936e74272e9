"""Logs handed on to others: XES documents, pseudonymous logs, order deviations and forecasts."""

import datetime
import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

import compare as C
from histolog import jobs
from histolog import schema as S
from histolog.plans import forecast, pseudonyms
from histolog.plans import log_sql as L
from histolog.sources.lis import read_tables

AT = datetime.datetime(2024, 3, 1, 12, 0, 0, 123456)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.process_order_deviations, L.PROCESS_ORDER_DEVIATIONS_SQL), (jobs.export_xes, L.EXPORT_XES_SQL)])
def test_equal_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    df = job(spark, d)
    got, want = C.spark_rows(df), C.duck_rows(C.duck(d), sql, df.columns)
    assert C.same_bag(got, want), C.diff(got, want)


def test_keys_stand_for_ids_under_one_secret(spark, odd_dir, monkeypatch, capfd):
    secret = "a secret made up for this test"
    log = jobs.stored_event_log(spark, odd_dir)
    out = pseudonyms.pseudonymous_log(log, secret.encode())
    out.explain("extended")
    assert secret not in capfd.readouterr().out
    monkeypatch.setenv(jobs.SECRET_VARIABLE, secret)
    export = jobs.pseudonymous_event_log(spark, odd_dir)
    assert Counter(C.spark_rows(export)) == Counter(C.spark_rows(out))

    ids = defaultdict(set)
    both = log.select("*", *[c.alias(n) for n, c in zip(("ck", "tk", "uk"), pseudonym_columns(secret.encode()))])
    for r in both.collect():
        ids["case", r.ck].add(r.requisitionid)
        ids["case" if r.token_type == 0 else "token", r.tk].add(r.token_id)
        ids["user", r.uk].add(r.username)
    assert all(len(found) == 1 and (key is None) == (found == {None}) for (_, key), found in ids.items())
    assert len({key for _, key in ids if key}) == len({(kind, i) for (kind, key), found in ids.items() if key for i in found})
    other = pseudonyms.pseudonymous_log(log, b"another secret of some length").select("case_key").distinct()
    assert other.join(out, "case_key").count() == 0
    with pytest.raises(ValueError):
        pseudonyms.pseudonymous_log(log, b"short")


def pseudonym_columns(secret):
    from pyspark.sql import functions as F

    key = pseudonyms.keyed_ids(secret)
    token = F.when(F.col("token_type") == 0, F.lit("case")).otherwise(F.lit("token"))
    return key("case", "requisitionid"), key(token, "token_id"), key("user", "username")


def test_forecast_beats_the_median_and_sees_no_later_rows(spark, data_root):
    from pyspark.sql import functions as F

    events, _ = read_tables(spark, os.path.join(data_root, "sf0.01"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    held = forecast.remaining_time_forecast(events, f"{folder}/a").collect()
    cases = forecast.open_cases(events).collect()
    last = sorted(cases, key=lambda r: (r.registered_at, r.requisitionid))[len(cases) - len(cases) // 5 :]
    assert {r.requisitionid: r.actual_hours for r in held} == {r.requisitionid: r.hours for r in last}
    assert all(r.predicted_hours >= 0 for r in held)
    report = spark.read.json(f"{folder}/a/report").first()
    assert report.model_error <= 0.9 * report.median_error

    # Without anything that happened after the last forecast, the forecasts are the same.
    end = max(r.registered_at for r in last) + datetime.timedelta(hours=48)
    known = events.where(F.col("happened_at") <= F.lit(end))
    again = {r.requisitionid: r.predicted_hours for r in forecast.remaining_time_forecast(known, f"{folder}/b").collect()}
    assert again == {r.requisitionid: r.predicted_hours for r in held}


def test_forecast_of_small_and_odd_tables(spark, odd_dir):
    events, _ = read_tables(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = forecast.remaining_time_forecast(events, f"{folder}/odd")
    assert out.where("predicted_hours is null or predicted_hours < 0").count() == 0
    assert forecast.remaining_time_forecast(events.limit(0), f"{folder}/none").count() == 0
