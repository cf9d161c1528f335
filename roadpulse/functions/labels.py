"""Display strings of the lookup pages, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean unit words of the status card: hour, minute, hours (of a duration).
HOUR_WORD = "시"
MINUTE_WORD = "분"
DURATION_HOURS_WORD = "시간"
MINUTES_PER_DAY = 1440


def route_label(route_no: Column, route_name: Column) -> Column:
    """Button label of a route: code, a dot and one blank, then the name."""
    return F.concat(route_no, F.lit(". "), route_name)


def route_code(label: Column) -> Column:
    """Route code carried back by a button label: its first 4 characters."""
    return F.substring(label, 1, 4)


def clock_label(hhmm: Column) -> Column:
    """``'1405'`` becomes ``'14시 05분'``; the text is taken as it is."""
    rest = hhmm.substr(F.lit(3), F.length(hhmm))
    return F.concat(F.substring(hhmm, 1, 2), F.lit(f"{HOUR_WORD} "), rest, F.lit(MINUTE_WORD))


def time_label(ts: Column) -> Column:
    """A timestamp's clock as ``HH시 mm분``."""
    return F.concat(
        F.date_format(ts, "HH"), F.lit(f"{HOUR_WORD} "), F.date_format(ts, "mm"), F.lit(MINUTE_WORD)
    )


def duration_label(minutes: Column) -> Column:
    """Travel time in minutes as the status card prints it.

    Below 60: ``'59분'`` (also ``'-1분'``). Otherwise hours and two-digit
    minutes, with a day prefix once a day is reached: ``'1시간 05분'``,
    ``'1 day, 0시간 00분'``, ``'2 days, 0시간 00분'``.
    """
    m = minutes.cast("long")
    days = F.floor(m / MINUTES_PER_DAY).cast("long")
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(days == 1, F.lit("1 day, "))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, ")))
    )
    rest = F.pmod(m, F.lit(MINUTES_PER_DAY))
    hours = F.floor(rest / 60).cast("long").cast("string")
    mins = F.lpad(F.pmod(m, F.lit(60)).cast("string"), 2, "0")
    long_form = F.concat(prefix, hours, F.lit(f"{DURATION_HOURS_WORD} "), mins, F.lit(MINUTE_WORD))
    return F.when(m < 60, F.concat(m.cast("string"), F.lit(MINUTE_WORD))).otherwise(long_form)


def speed_label(speed: Column) -> Column:
    return F.concat(speed, F.lit("Km/h"))


def share_label(share: Column) -> Column:
    return F.concat(share, F.lit("%"))
