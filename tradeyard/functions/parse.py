"""Strict text-to-type parsing of CSV fields.

Spark's casts are lenient (they trim blanks and accept ``1e5`` as a decimal or
a bare date as a timestamp). Each parser below first checks the text against
the exact notation the pipeline accepts, then uses ``try_cast`` so that values
out of range become null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ISO-8601 date-time with T or a space, optional fraction, optional zone offset.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
HAS_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(text: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Plain decimal notation, rounded half-up to ``scale``; null when it does not fit."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 date-time to its UTC wall-clock time as TIMESTAMP_NTZ.

    Text without an offset is read as UTC, and without seconds as the full minute. After the strict format check,
    Spark's own ISO cast does the parsing (an absent offset is made explicit
    as ``Z``), and the instant is rebased onto the UTC epoch, so the result
    does not depend on the session time zone. Null when the text is no valid
    date-time.
    """
    t = _col(text)
    seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 16)))
    zoned = F.when(t.rlike(HAS_OFFSET), seconds).otherwise(F.concat(seconds, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    return F.when(t.rlike(TIMESTAMP_TEXT), utc)
