"""Column functions against hand-worked values and a sweep over Python's calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.functions import calendar as cal
from parley.functions import epoch
from parley.plans import dimensions as dims

EPOCH_CASES = [
    ("1451606400.000002", dt.datetime(2016, 1, 1, 0, 0, 0), 20160101, 0),
    ("1451606399.999999", dt.datetime(2015, 12, 31, 23, 59, 59), 20151231, 86399),
    ("1451649600.000100", dt.datetime(2016, 1, 1, 12, 0, 0), 20160101, 43200),
    ("1451606461", dt.datetime(2016, 1, 1, 0, 1, 1), 20160101, 61),
    ("2147483648.000000", dt.datetime(2038, 1, 19, 3, 14, 8), 20380119, 11648),
    ("abc", None, None, None),
    (None, None, None, None),
    ("1.7e9", None, None, None),
    (" 1451606400", None, None, None),
    ("1451606400.1234567", None, None, None),
]


def test_epoch_parsing_cuts_the_fraction_and_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(c[0],) for c in EPOCH_CASES], "ts string")
    got = df.select(
        "ts", epoch.epoch_to_timestamp("ts"), epoch.ts_date_key("ts"), epoch.ts_time_key("ts")
    ).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in EPOCH_CASES]


def test_readable_timestamps(spark):
    values = ["1", "1.5", "1.123456", "1.", ".5", "1.1234567", "", None, "１２"]
    got = spark.createDataFrame([(v,) for v in values], "ts string").select(epoch.is_readable_ts("ts")).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, False, False]


CALENDAR_CASES = [
    (dt.date(2014, 1, 1), "1st", "Wednesday", 1, 1, 1, 1, 4, 2, "FY 13/14"),
    (dt.date(2014, 1, 5), "5th", "Sunday", 1, 5, 2, 2, 4, 2, "FY 13/14"),
    (dt.date(2014, 9, 30), "30th", "Tuesday", 5, 273, 40, 5, 12, 4, "FY 13/14"),
    (dt.date(2014, 10, 1), "1st", "Wednesday", 1, 274, 40, 1, 1, 1, "FY 14/15"),
    (dt.date(2015, 5, 31), "31st", "Sunday", 5, 151, 23, 6, 8, 3, "FY 14/15"),
    (dt.date(2016, 1, 1), "1st", "Friday", 1, 1, 1, 1, 4, 2, "FY 15/16"),
    (dt.date(2016, 2, 29), "29th", "Monday", 5, 60, 10, 5, 5, 2, "FY 15/16"),
    (dt.date(2016, 12, 31), "31st", "Saturday", 5, 366, 53, 5, 3, 1, "FY 16/17"),
]


def test_calendar_parts(spark):
    dates = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES], "date date")
    got = dims.dim_date(dates).select(
        "date", "day_suffix", "day_of_week", "dow_in_month", "day_of_year", "week_of_year",
        "week_of_month", "fiscal_month", "fiscal_quarter", "fiscal_year",
    ).orderBy("date").collect()
    assert [tuple(r) for r in got] == CALENDAR_CASES


def test_default_range_and_week_54(spark):
    default = dims.dim_date(dims.date_span(spark))
    assert default.count() == 1096
    assert default.filter(F.col("holiday_text").isNotNull()).count() == 42
    ends = spark.createDataFrame([(dt.date(2000, 12, 31),), (dt.date(2028, 12, 31),)], "date date")
    assert [r[0] for r in ends.select(cal.week_of_year("date")).collect()] == [54, 54]


MOVING = {
    2014: ["01-20", "02-17", "05-11", "05-26", "06-15", "09-01", "11-04", "11-11", "11-27"],
    2015: ["01-19", "02-16", "05-10", "05-25", "06-21", "09-07", "11-03", "11-17", "11-26"],
    2016: ["01-18", "02-15", "05-08", "05-30", "06-19", "09-05", "11-08", "11-15", "11-24"],
}
MOVING_LABELS = ["Martin Luther King Jr Day", "President's Day", "Mother's Day", "Memorial Day",
                 "Father's Day", "Labor Day", "Election Day", None, "Thanksgiving Day"]


@pytest.mark.parametrize("compat", [False, True])
def test_moving_holidays(spark, compat):
    dim = dims.dim_date(dims.date_span(spark), compat=compat)
    got = {(r["date"].isoformat()[5:], r["date"].year): r["holiday_text"]
           for r in dim.filter(F.col("holiday_text").isNotNull()).collect()}
    for year, days in MOVING.items():
        for day, label in zip(days, MOVING_LABELS):
            if label == "Election Day" and compat:
                continue
            if label is None:
                label = "Election Day" if compat else None
            if label == "Martin Luther King Jr Day" and compat:
                label = "Martin Luthor King Jr Day"
            if label is None:
                assert (day, year) not in got
            else:
                assert got[(day, year)] == label


def test_compat_spellings(spark):
    dim = dims.dim_date(dims.date_span(spark), compat=True)
    row = dim.filter(F.col("date") == dt.date(2014, 7, 4)).first()
    assert row["holiday_text"] == "Independance Day"
    assert row["fiscal_year"] == "FY 13/14  " and len(row["fiscal_year"]) == 10
    assert row["year"] == "2014" and row["fiscal_quarter_name"] == "Forth"


def _python_week_of_year(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    w1 = (jan1.isoweekday() % 7) + 1
    return (d.timetuple().tm_yday + w1 - 2) // 7 + 1


def test_calendar_sweep_against_python(spark):
    start, end = dt.date(1990, 1, 1), dt.date(2031, 1, 1)
    dim = dims.dim_date(dims.date_span(spark, start, end), offset=-3)
    rows = dim.select("date", "date_key", "week_of_year", "week_of_month", "dow_in_month",
                      "fiscal_month", "day_of_week").collect()
    assert len(rows) == (end - start).days
    for r in rows:
        d = r["date"]
        assert r["date_key"] == int(d.strftime("%Y%m%d"))
        assert r["week_of_year"] == _python_week_of_year(d)
        first = d.replace(day=1)
        assert r["week_of_month"] == (d.day + (first.isoweekday() % 7) + 1 - 2) // 7 + 1
        assert r["dow_in_month"] == (d.day - 1) // 7 + 1
        assert r["fiscal_month"] == (d.month - 1 - 3) % 12 + 1
        assert r["day_of_week"] == d.strftime("%A")


TIME_CASES = [
    (0, "00:00:00", "00", "00", "AM", "12:00:00 AM"),
    (3661, "01:01:01", "01", "01", "AM", "01:01:01 AM"),
    (43200, "12:00:00", "12", "12", "PM", "12:00:00 PM"),
    (86399, "23:59:59", "11", "23", "PM", "11:59:59 PM"),
]


@pytest.mark.parametrize("one_based", [False, True])
def test_time_of_day(spark, one_based):
    dim = dims.dim_time(spark, one_based)
    assert dim.count() == 86400
    shift = 1 if one_based else 0
    keys = [c[0] + shift for c in TIME_CASES]
    got = dim.filter(F.col("time_key").isin(keys)).select(
        "time_key", "time", "hour", "military_hour", "am_pm", "standard_time"
    ).orderBy("time_key").collect()
    assert [tuple(r) for r in got] == [(c[0] + shift, *c[1:]) for c in TIME_CASES]


def test_days_up_to_a_far_future_message_are_made_in_many_tasks(spark):
    """Seconds read from milliseconds put a message of 2016 into the year 47969."""
    keys = spark.createDataFrame([(20160101,), (479690615,), (None,)], "date_key int")
    span = dims.date_span(spark, date_keys=keys)
    first, last, days = span.agg(F.min(F.unix_date("date")), F.max(F.unix_date("date")), F.countDistinct("date")).first()
    assert span.limit(1).first().date == dims.DEFAULT_START and days == last - first + 1 > 16_000_000
    assert span.select(F.spark_partition_id()).distinct().count() > 100
