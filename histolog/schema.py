"""Declared schemas of the audit tables and of the event log."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = [
    "eventid",
    "eventdate",
    "eventtime",
    "requisitionid",
    "eventcategory",
    "tokenid",
    "info",
    "machine",
    "status",
    "username",
    "workstation",
]

LIS_EVENTS = T.StructType(
    [
        T.StructField("eventid", T.StringType()),
        T.StructField("eventdate", T.DateType()),
        T.StructField("eventtime", T.LongType()),
        T.StructField("requisitionid", T.LongType()),
        T.StructField("eventcategory", T.StringType()),
        T.StructField("tokenid", T.LongType()),
        T.StructField("info", T.StringType()),
        T.StructField("machine", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("username", T.LongType()),
        T.StructField("workstation", T.StringType()),
    ]
)

# The access extract writes the time of day as a string of digits.
LIS_ACCESS_RAW = T.StructType(
    [
        T.StructField("requisitionid", T.LongType()),
        T.StructField("eventdate", T.DateType()),
        T.StructField("eventtime", T.StringType()),
        T.StructField("username", T.LongType()),
    ]
)

LIS_ACCESS = T.StructType(
    [
        T.StructField("requisitionid", T.LongType()),
        T.StructField("eventdate", T.DateType()),
        T.StructField("eventtime", T.LongType()),
        T.StructField("username", T.LongType()),
    ]
)

LIS_EVENTS_LATE = T.StructType(
    LIS_EVENTS.fields + [T.StructField("delivered_at", T.TimestampNTZType())]
)

LOG_COLUMNS = [
    "event_name",
    "event_type",
    "happened_at",
    "requisitionid",
    "token_id",
    "token_type",
    "revision",
    "username",
    "workstation",
    "lab_ref",
]

EVENT_LOG = T.StructType(
    [
        T.StructField("event_name", T.IntegerType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("happened_at", T.TimestampNTZType()),
        T.StructField("requisitionid", T.LongType()),
        T.StructField("token_id", T.LongType()),
        T.StructField("token_type", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("username", T.LongType()),
        T.StructField("workstation", T.StringType()),
        T.StructField("lab_ref", T.IntegerType()),
    ]
)

LOG_TYPES = {f.name: f.dataType for f in EVENT_LOG.fields}
