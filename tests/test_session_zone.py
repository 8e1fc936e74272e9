"""Results do not depend on the session time zone."""

from collections import Counter

import pytest

import compare as C
from histolog import jobs


@pytest.mark.parametrize("name", ["event_timestamps", "actor_gap_to_next", "sectioning_batch_bounds", "case_throughput_times"])
def test_same_rows_in_another_session_zone(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    want = Counter(C.spark_rows(getattr(jobs, name)(spark, odd_dir)))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = Counter(C.spark_rows(getattr(jobs, name)(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
