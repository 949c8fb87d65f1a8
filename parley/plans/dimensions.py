"""Generated calendar, holiday, fiscal and time-of-day dimensions.

The date dimension is one projection over a generated range of days. Its
range is a parameter that widens to whole calendar years around every message
date, found with a one-row aggregate. Holidays are
rules evaluated per row; none needs a lookup table, a self-join or a loop.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import calendar as cal
from parley.functions.epoch import date_key_of_date, date_key_to_date, ts_date_key, ts_time_key
from parley.plans.landed_sql import with_landed

log = logging.getLogger(__name__)

DEFAULT_START = dt.date(2014, 1, 1)
DEFAULT_END = dt.date(2017, 1, 1)
DEFAULT_FISCAL_OFFSET = 3
DAYS_PER_TASK = 100_000

# Holidays on a fixed month and day: (month, day, label).
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (2, 14, "Valentine's Day"),
    (3, 17, "Saint Patrick's Day"),
    (7, 4, "Independence Day"),
    (10, 31, "Halloween"),
    (12, 25, "Christmas Day"),
]

# Holidays on the n-th weekday of a month: (month, weekday with Sunday 1, n, label, first year).
NTH_WEEKDAY_HOLIDAYS = [
    (1, 2, 3, "Martin Luther King Jr Day", 1983),
    (2, 2, 3, "President's Day", None),
    (5, 1, 2, "Mother's Day", None),
    (6, 1, 3, "Father's Day", None),
    (9, 2, 1, "Labor Day", None),
    (11, 5, 4, "Thanksgiving Day", None),
]

# Spellings the original report uses instead of the correct labels.
COMPAT_LABELS = {
    "Independence Day": "Independance Day",
    "Martin Luther King Jr Day": "Martin Luthor King Jr Day",
}


def _label(text: str, compat: bool) -> Column:
    return F.lit(COMPAT_LABELS.get(text, text) if compat else text)


def election_day(d: Column) -> Column:
    """The Tuesday after the first Monday of November."""
    return (F.month(d) == 11) & (F.dayofweek(d) == 3) & F.dayofmonth(d).between(2, 8)


def election_day_text_order(d: Column) -> Column:
    """Election Day as the original report finds it: the day after the November Monday
    whose day number, written as text, sorts first (so '10' precedes '3')."""
    first_of_nov = F.make_date(F.year(d), F.lit(11), F.lit(1))
    first_monday = F.pmod(F.lit(2) - F.dayofweek(first_of_nov), F.lit(7)) + 1
    mondays = F.sequence(first_monday, F.lit(30), F.lit(7))
    as_text_min = F.array_min(F.transform(mondays, lambda x: x.cast("string"))).cast("int")
    return (F.month(d) == 11) & (F.dayofmonth(d) == as_text_min + 1)


def holiday_text(d: Column, compat: bool = False) -> Column:
    """The holiday a date is, or NULL. Dates are never shifted to a weekday off."""
    expr = None

    def add(cond: Column, label: Column) -> None:
        nonlocal expr
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)

    month, day, dow = F.month(d), F.dayofmonth(d), F.dayofweek(d)
    for m, dd, text in FIXED_HOLIDAYS:
        add((month == m) & (day == dd), _label(text, compat))
    nth = cal.weekday_occurrence(d)
    for m, weekday, n, text, since in NTH_WEEKDAY_HOLIDAYS:
        cond = (month == m) & (dow == weekday) & (nth == n)
        if since is not None:
            cond = cond & (F.year(d) >= since)
        add(cond, _label(text, compat))
    add((month == 5) & (dow == 2) & cal.is_last_weekday_of_month(d), F.lit("Memorial Day"))
    add(election_day_text_order(d) if compat else election_day(d), F.lit("Election Day"))
    return expr


def date_span(
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    date_keys: DataFrame | None = None,
) -> DataFrame:
    """One ``date`` row per day of [start, end), widened to whole years holding every
    non-NULL ``date_key`` of ``date_keys``.

    The bounds are read as one row of day numbers, since a ``date`` in Python ends with the
    year 9999. The days between them are generated in parts of ``DAYS_PER_TASK``: one
    message stamped far in the future makes millions.
    """
    bounds = [F.unix_date(F.lit(start)), F.unix_date(F.lit(end))]
    if date_keys is None:
        date_keys = spark.range(1)
    else:
        date_keys = date_keys.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
        lo = F.trunc(date_key_to_date(F.col("lo")), "year")
        hi = F.add_months(F.trunc(date_key_to_date(F.col("hi")), "year"), 12)
        bounds = [F.least(bounds[0], F.unix_date(lo)), F.greatest(bounds[1], F.unix_date(hi))]
    return _days(spark, *date_keys.select(*bounds).first())


def _days(spark: SparkSession, first: int, after: int) -> DataFrame:
    """One ``date`` row per day number from ``first`` to before ``after``, made in parts of ``DAYS_PER_TASK``."""
    tasks = max(0, after - first) // DAYS_PER_TASK + 1
    return spark.range(first, after, numPartitions=tasks).select(F.date_from_unix_date(F.col("id").cast("int")).alias("date"))


def date_span_between(dated: DataFrame) -> DataFrame:
    """One ``date`` row per day from the least to the greatest ``date`` of ``dated``, inclusive."""
    first, last = dated.agg(F.unix_date(F.min("date")), F.unix_date(F.max("date"))).first()
    return _days(dated.sparkSession, first or 0, 0 if last is None else last + 1)


def dim_date(dates: DataFrame, offset: int = DEFAULT_FISCAL_OFFSET, compat: bool = False) -> DataFrame:
    """The date dimension over a ``date`` column: calendar parts, Sunday weeks, holidays, fiscal calendar.

    With ``compat`` the original report's spellings, text year, 'Forth' and
    blank-padded fiscal label are reproduced, and Election Day follows its
    text ordering of November Mondays.
    """
    d = F.col("date")
    year = F.year(d)
    fq = cal.fiscal_quarter(d, offset)
    label = cal.fiscal_year_label(d, offset)
    return dates.select(
        date_key_of_date(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        cal.day_suffix(d).alias("day_suffix"),
        cal.weekday_name(d).alias("day_of_week"),
        cal.weekday_occurrence(d).alias("dow_in_month"),
        F.dayofyear(d).alias("day_of_year"),
        cal.week_of_year(d).alias("week_of_year"),
        cal.week_of_month(d).alias("week_of_month"),
        F.month(d).alias("month"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        cal.quarter_name(F.quarter(d)).alias("quarter_name"),
        (year.cast("string") if compat else year).alias("year"),
        F.date_format(d, "MM/dd/yyyy").alias("standard_date"),
        holiday_text(d, compat).alias("holiday_text"),
        cal.fiscal_month(d, offset).alias("fiscal_month"),
        fq.alias("fiscal_quarter"),
        cal.quarter_name(fq, "Forth" if compat else "Fourth").alias("fiscal_quarter_name"),
        (F.rpad(label, 10, " ") if compat else label).alias("fiscal_year"),
    )


def holidays(dim: DataFrame) -> DataFrame:
    """Every holiday date of a date dimension, with its year and label."""
    return dim.filter(F.col("holiday_text").isNotNull()).select(
        "date", F.col("year").cast("int").alias("year"), "holiday_text"
    )


def fiscal_periods(dim: DataFrame) -> DataFrame:
    """First day, last day and day count of each fiscal (year, quarter) present in a date dimension."""
    return dim.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )


def dim_time(spark: SparkSession, one_based: bool = False) -> DataFrame:
    """One row per second of the day. ``one_based`` numbers midnight 1, as the original report does."""
    secs = F.col("id")
    parts = cal.clock_parts(secs)
    key = (secs + 1) if one_based else secs
    return spark.range(86400).select(
        key.cast("int").alias("time_key"),
        *[parts[c].alias(c) for c in
          ("time", "hour", "military_hour", "minute", "second", "am_pm", "standard_time")],
    )


def messages_without_time_row(messages: DataFrame, times: DataFrame) -> DataFrame:
    """Messages with a readable ts whose time key (0 at midnight) has no row in ``times``."""
    keyed = messages.withColumn("_time_key", ts_time_key("ts")).filter(
        F.col("_time_key").isNotNull()
    )
    return keyed.join(
        F.broadcast(times.select(F.col("time_key").alias("_time_key"))), "_time_key", "left_anti"
    ).drop("_time_key")


def report_time_key_gaps(messages: DataFrame, times: DataFrame) -> int:
    """Count and log the messages whose time key has no row in the time dimension."""
    missing = messages_without_time_row(messages, times).count()
    log.log(logging.WARNING if missing else logging.INFO, "messages whose time key has no time dimension row: %d", missing)
    return missing


def message_date_keys(items: DataFrame) -> DataFrame:
    """``date_key`` of every message item: the input that widens the date range."""
    return items.select(ts_date_key("ts").alias("date_key"))


# Reference SQL (DuckDB) of the generated dimensions with their defaults, over
# the landed tables (which only widen the date range). Weekday 0 is Sunday in DuckDB.

# Holiday label of a date ``date``, with weekday 0 = Sunday as DuckDB counts.
HOLIDAY_CASE_SQL = r"""
CASE
  WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
  WHEN month(date) = 2 AND day(date) = 14 THEN 'Valentine''s Day'
  WHEN month(date) = 3 AND day(date) = 17 THEN 'Saint Patrick''s Day'
  WHEN month(date) = 7 AND day(date) = 4 THEN 'Independence Day'
  WHEN month(date) = 10 AND day(date) = 31 THEN 'Halloween'
  WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day'
  WHEN month(date) = 1 AND dayofweek(date) = 1 AND day(date) BETWEEN 15 AND 21 AND year(date) >= 1983
    THEN 'Martin Luther King Jr Day'
  WHEN month(date) = 2 AND dayofweek(date) = 1 AND day(date) BETWEEN 15 AND 21 THEN 'President''s Day'
  WHEN month(date) = 5 AND dayofweek(date) = 0 AND day(date) BETWEEN 8 AND 14 THEN 'Mother''s Day'
  WHEN month(date) = 5 AND dayofweek(date) = 1 AND day(date) >= 25 THEN 'Memorial Day'
  WHEN month(date) = 6 AND dayofweek(date) = 0 AND day(date) BETWEEN 15 AND 21 THEN 'Father''s Day'
  WHEN month(date) = 9 AND dayofweek(date) = 1 AND day(date) <= 7 THEN 'Labor Day'
  WHEN month(date) = 11 AND dayofweek(date) = 2 AND day(date) BETWEEN 2 AND 8 THEN 'Election Day'
  WHEN month(date) = 11 AND dayofweek(date) = 4 AND day(date) BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
END
"""

DIM_TIME_SQL = r"""
WITH s AS (SELECT range AS t, range // 3600 AS h, (range % 3600) // 60 AS m, range % 60 AS sec FROM range(86400))
SELECT CAST(t AS INTEGER) AS time_key,
       lpad(h::VARCHAR, 2, '0') || ':' || lpad(m::VARCHAR, 2, '0') || ':' || lpad(sec::VARCHAR, 2, '0') AS time,
       lpad((CASE WHEN h <= 12 THEN h ELSE h - 12 END)::VARCHAR, 2, '0') AS hour,
       lpad(h::VARCHAR, 2, '0') AS military_hour, lpad(m::VARCHAR, 2, '0') AS minute,
       lpad(sec::VARCHAR, 2, '0') AS second, CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       lpad((CASE WHEN h IN (0, 12) THEN 12 ELSE h % 12 END)::VARCHAR, 2, '0') || ':' || lpad(m::VARCHAR, 2, '0')
         || ':' || lpad(sec::VARCHAR, 2, '0') || ' ' || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS standard_time
FROM s
"""

DIM_TIME_COMPAT_SQL = "SELECT time_key + 1 AS time_key, * EXCLUDE (time_key) FROM (" + DIM_TIME_SQL + ")"

_DATE_SPAN_SQL = with_landed(r"""
, keys AS (SELECT CAST(strftime(make_timestamp(secs * 1000000), '%Y%m%d') AS INTEGER) AS k FROM kept
           WHERE secs IS NOT NULL),
bounds AS (SELECT least(DATE '2014-01-01',
                        CAST(date_trunc('year', strptime(min(k)::VARCHAR, '%Y%m%d')) AS DATE)) AS s,
                  greatest(DATE '2017-01-01',
                        CAST(date_trunc('year', strptime(max(k)::VARCHAR, '%Y%m%d')) + INTERVAL 1 YEAR AS DATE)) AS e
           FROM keys),
days AS (SELECT CAST(g AS DATE) AS date FROM bounds, generate_series(s, e - 1, INTERVAL 1 DAY) t(g))
""")

HOLIDAYS_SQL = _DATE_SPAN_SQL + (
    "SELECT date, year(date) AS year, holiday_text FROM (SELECT date, "
    + HOLIDAY_CASE_SQL
    + " AS holiday_text FROM days) WHERE holiday_text IS NOT NULL"
)

DIM_DATE_SQL = _DATE_SPAN_SQL + r"""
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, day(date) AS day,
       day(date)::VARCHAR || CASE WHEN day(date) BETWEEN 11 AND 13 THEN 'th'
                                  WHEN day(date) % 10 = 1 THEN 'st' WHEN day(date) % 10 = 2 THEN 'nd'
                                  WHEN day(date) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       dayname(date) AS day_of_week, (day(date) - 1) // 7 + 1 AS dow_in_month, dayofyear(date) AS day_of_year,
       (dayofyear(date) + dayofweek(date_trunc('year', date)) + 1 - 2) // 7 + 1 AS week_of_year,
       (day(date) + dayofweek(date_trunc('month', date)) + 1 - 2) // 7 + 1 AS week_of_month,
       month(date) AS month, monthname(date) AS month_name, quarter(date) AS quarter,
       ['First', 'Second', 'Third', 'Fourth'][quarter(date)] AS quarter_name, year(date) AS year,
       strftime(date, '%m/%d/%Y') AS standard_date, """ + HOLIDAY_CASE_SQL + r""" AS holiday_text,
       (month(date) - 1 + 3) % 12 + 1 AS fiscal_month, ((month(date) - 1 + 3) % 12) // 3 + 1 AS fiscal_quarter,
       ['First', 'Second', 'Third', 'Fourth'][((month(date) - 1 + 3) % 12) // 3 + 1] AS fiscal_quarter_name,
       'FY ' || lpad(((year(date) - CAST(month(date) < 10 AS INTEGER)) % 100)::VARCHAR, 2, '0') || '/'
         || lpad(((year(date) - CAST(month(date) < 10 AS INTEGER) + 1) % 100)::VARCHAR, 2, '0') AS fiscal_year
FROM days
"""

FISCAL_PERIODS_SQL = (
    "SELECT fiscal_year, fiscal_quarter, min(date) AS first_date, max(date) AS last_date, count(*) AS days FROM ("
    + DIM_DATE_SQL
    + ") GROUP BY ALL"
)
