"""Code expressions: lifecycle from an action code, code tables, duration text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lifecycle_from_code(code, start_code: str = "START") -> Column:
    """1 (start) when the code is exactly the start code, else 2 (finish), null included."""
    return F.when(_col(code) == F.lit(start_code), F.lit(1)).otherwise(F.lit(2)).cast("int")


def map_codes(code, mapping: dict, default=None) -> Column:
    """Map a code through a small table with exact comparison; unmatched or null gives ``default``."""
    c = _col(code)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    fallback = F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def parse_duration_minutes(text, pattern: str = r"(\d+(,\d+)?) timer") -> Column:
    """Whole minutes of the first ``<hours> timer`` in a program text.

    The hours may carry a decimal comma.  Hours times 60, truncated toward zero;
    no match (or null text) gives null.
    """
    hours = F.regexp_extract(_col(text), pattern, 1)
    whole = F.regexp_extract(hours, "^[0-9]*", 0).try_cast("decimal(20,0)") * F.lit(60)
    # Sixty times the digits after the comma, carried from the last to the first: exact at any length.
    digits = F.reverse(F.regexp_extract_all(F.regexp_extract(hours, "[,.]([0-9]+)", 1), F.lit("[0-9]"), F.lit(0)))
    rest = F.aggregate(digits, F.lit(0), lambda carry, d: F.floor((60 * d.cast("int") + carry) / 10).cast("int"))
    return F.when(hours != F.lit(""), (whole + rest).try_cast("long"))
