"""Event logs for research, with keys in the place of case, token and user ids."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog import config as C


def keyed_ids(secret: bytes):
    """A function of a kind and a column of ids that gives each id a key, by HMAC-SHA256 under ``secret``.

    The secret travels inside the function only.  As a literal in an expression it would appear in
    query plans and so in Spark's event log.
    """

    @F.pandas_udf("string")
    def key(kinds: pd.Series, ids: pd.Series) -> pd.Series:
        names = kinds + ":" + ids
        keys = {n: hmac.digest(secret, n.encode(), "sha256").hex() for n in names.dropna().unique()}
        return names.map(keys)

    return lambda kind, column: key(kind if isinstance(kind, Column) else F.lit(kind), F.col(column).cast("string"))


def pseudonymous_log(log: DataFrame, secret: bytes) -> DataFrame:
    """``log`` with ``case_key``, ``token_key`` and ``user_key`` for its ids; all other columns stay.

    Equal ids of a kind have equal keys, in every run with the same secret.  Kinds are cases (also where
    a token is the case), other tokens, and users.  Without the secret neither the key can be worked
    out from the id nor the id from the key.  Null ids stay null.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have 16 bytes or more, or ids could be found by trying secrets")
    key = keyed_ids(secret)
    token = F.when(F.col("token_type") == C.CASE_TOKEN, F.lit("case")).otherwise(F.lit("token"))
    return log.select(
        "event_name",
        "event_type",
        "happened_at",
        key("case", "requisitionid").alias("case_key"),
        key(token, "token_id").alias("token_key"),
        "token_type",
        "revision",
        key("user", "username").alias("user_key"),
        "workstation",
        "lab_ref",
    )
