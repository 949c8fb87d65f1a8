"""Column functions for the calendar, fiscal and time-of-day dimensions.

Every value is a closed-form expression over a date (or a second of the day),
so a dimension is one projection over a generated range and needs no loops,
self-joins or windows. Weeks start on Sunday and weekday 1 is Sunday, which is
what ``dayofweek`` returns; ISO ``weekofyear`` is deliberately not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


# Quarter names, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def day_suffix(d: Column | str) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 21st ..."""
    day = F.dayofmonth(_col(d))
    last = F.pmod(day, F.lit(10))
    suffix = (
        F.when(day.between(11, 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix)


def weekday_name(d: Column | str) -> Column:
    """English weekday name."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """English month name."""
    return F.date_format(_col(d), "MMMM")


def quarter_name(q: Column | str, fourth: str = "Fourth") -> Column:
    """'First' .. 'Fourth' for quarter numbers 1 .. 4."""
    names = QUARTER_NAMES[:3] + [fourth]
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(q))


def weekday_occurrence(d: Column | str) -> Column:
    """Which occurrence (1-5) of its weekday the date is within its month."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")


def week_of_year(d: Column | str) -> Column:
    """Sunday-based week of the year: week 1 holds 1 January; 1 to 54."""
    d = _col(d)
    w1 = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + w1 - 2) / 7) + 1).cast("int")


def week_of_month(d: Column | str) -> Column:
    """Sunday-based week of the month: week 1 holds the 1st; 1 to 6."""
    d = _col(d)
    w1 = F.dayofweek(F.trunc(d, "month"))
    return (F.floor((F.dayofmonth(d) + w1 - 2) / 7) + 1).cast("int")


def is_last_weekday_of_month(d: Column | str) -> Column:
    """True when no later day of the same month falls on the same weekday."""
    d = _col(d)
    return F.date_add(d, 7) > F.last_day(d)


def fiscal_month(d: Column | str, offset: int) -> Column:
    """Month number within a fiscal year that starts ``offset`` months early."""
    return (F.pmod(F.month(_col(d)) - 1 + F.lit(offset), F.lit(12)) + 1).cast("int")


def fiscal_quarter(d: Column | str, offset: int) -> Column:
    """Quarter (1-4) within the fiscal year."""
    return (F.floor((fiscal_month(d, offset) - 1) / 3) + 1).cast("int")


def fiscal_start_year(d: Column | str, offset: int) -> Column:
    """Calendar year in which the date's fiscal year begins."""
    d = _col(d)
    first_month = (-offset) % 12 + 1
    return (F.year(d) - (F.month(d) < F.lit(first_month)).cast("int")).cast("int")


def fiscal_year_label(d: Column | str, offset: int) -> Column:
    """'FY aa/bb' with the two-digit years in which the fiscal year starts and ends."""
    y = fiscal_start_year(d, offset)
    return F.concat(F.lit("FY "), _two_digits(F.pmod(y, F.lit(100))), F.lit("/"),
                    _two_digits(F.pmod(y + 1, F.lit(100))))


def clock_parts(second_of_day: Column | str) -> dict[str, Column]:
    """Text parts of a second of the day (0-86399).

    ``hour`` is the 12-hour clock as the reporting layer shows it: '00' during
    the midnight hour and '12' at noon. ``standard_time`` shows 12 for both.
    """
    s = _col(second_of_day)
    h = F.floor(s / 3600).cast("int")
    m = F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int")
    sec = F.pmod(s, F.lit(60)).cast("int")
    hour12 = F.when(h <= 12, h).otherwise(h - 12)
    std_hour = F.when((h == 0) | (h == 12), F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    am_pm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return {
        "time": F.concat_ws(":", _two_digits(h), _two_digits(m), _two_digits(sec)),
        "hour": _two_digits(hour12),
        "military_hour": _two_digits(h),
        "minute": _two_digits(m),
        "second": _two_digits(sec),
        "am_pm": am_pm,
        "standard_time": F.concat(
            F.concat_ws(":", _two_digits(std_hour), _two_digits(m), _two_digits(sec)), F.lit(" "), am_pm
        ),
    }


def render_as_text(c: Column | str) -> Column:
    """A value as the original report's text rendering shows it: NULL becomes '', flags 'True' and 'False'."""
    text = _col(c).cast("string")
    flags = F.when(F.typeof(_col(c)) == "boolean", F.initcap(text)).otherwise(text)
    return F.coalesce(flags, F.lit(""))
