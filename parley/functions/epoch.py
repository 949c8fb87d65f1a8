"""Column functions for the chat API's epoch timestamps.

Message timestamps arrive as text: whole epoch seconds, optionally followed by
a '.' and up to six fraction digits. The text itself is part of a message's
identity, so it is kept as given; these helpers derive values from it without
ever going through a floating-point number or the session time zone.

Each helper references its input once. The optimizer pushes filters on derived
columns below aggregations, where the derivation is inlined; an expression
that used its input several times would multiply at every level of nesting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by '.' and one to six digits.
READABLE_TS = r"^[0-9]+(\.[0-9]{1,6})?\z"

# The whole seconds of a readable timestamp.
_WHOLE_SECONDS = r"^([0-9]+)(?:\.[0-9]{1,6})?\z"

# The greatest distance from 1970 in seconds that a timestamp can hold (64-bit microseconds).
MAX_TIMESTAMP_SECOND = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def is_readable_ts(ts: Column | str) -> Column:
    """True when ``ts`` is digits with an optional fraction of one to six digits."""
    return F.coalesce(_col(ts).rlike(READABLE_TS), F.lit(False))


def ts_value(ts: Column | str) -> Column:
    """The readable timestamp as ``decimal(38,6)``, the widest type there is; NULL when unreadable."""
    ts = _col(ts)
    return F.when(is_readable_ts(ts), ts.try_cast("decimal(38,6)"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a readable timestamp, fraction cut (never rounded), as bigint."""
    return F.regexp_extract(_col(ts), _WHOLE_SECONDS, 1).try_cast("bigint")


def seconds_to_timestamp(secs: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``secs`` seconds, as ``timestamp_ntz`` (UTC wall clock); NULL beyond that type."""
    held = F.nullif(F.greatest(F.least(_col(secs), F.lit(MAX_TIMESTAMP_SECOND)), F.lit(-MAX_TIMESTAMP_SECOND)), F.lit(MAX_TIMESTAMP_SECOND))
    return F.timestamp_add("SECOND", F.nullif(held, F.lit(-MAX_TIMESTAMP_SECOND)), _epoch_ntz())


def seconds_to_date(secs: Column | str) -> Column:
    """UTC calendar day of an epoch second."""
    return F.date_from_unix_date(F.floor(_col(secs) / 86400).try_cast("int"))


def date_key_of_date(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date."""
    d = _col(d)
    return (F.year(d).cast("bigint") * 10000 + F.month(d) * 100 + F.dayofmonth(d)).try_cast("int")


def seconds_to_date_key(secs: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of the UTC day of an epoch second."""
    return date_key_of_date(seconds_to_date(secs))


def seconds_to_time_key(secs: Column | str) -> Column:
    """Seconds since UTC midnight, 0 to 86399."""
    return F.pmod(_col(secs), F.lit(86400)).cast("int")


def epoch_to_timestamp(ts: Column | str) -> Column:
    """UTC ``timestamp_ntz`` of a text epoch; NULL when unreadable."""
    return seconds_to_timestamp(epoch_seconds(ts))


def ts_date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a text epoch's UTC day; NULL when unreadable."""
    return seconds_to_date_key(epoch_seconds(ts))


def ts_time_key(ts: Column | str) -> Column:
    """Seconds since UTC midnight of a text epoch; NULL when unreadable."""
    return seconds_to_time_key(epoch_seconds(ts))


def date_key_to_date(key: Column | str) -> Column:
    """The date of an integer ``yyyyMMdd`` key."""
    key = _col(key)
    return F.make_date(
        F.floor(key / 10000).cast("int"),
        F.pmod(F.floor(key / 100), F.lit(100)).cast("int"),
        F.pmod(key, F.lit(100)).cast("int"),
    )
