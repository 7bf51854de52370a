"""Calendar parts of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 2021  # quarter_order 1 is the first quarter of this year


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_month(ts: Column) -> Column:
    """Calendar month ``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def utc_quarter_order(ts: Column, first_year: int = FIRST_YEAR) -> Column:
    """``(year - first_year) * 4 + quarter`` of an instant in UTC."""
    w = utc_wall_clock(ts)
    return ((F.year(w) - first_year) * 4 + F.quarter(w)).cast("int")


def quarter_label(ts: Column) -> Column:
    """Quarter label like ``2022Q2`` of an instant in UTC."""
    w = utc_wall_clock(ts)
    return F.concat(F.year(w).cast("string"), F.lit("Q"), F.quarter(w).cast("string"))


def label_of_quarter_order(order: Column, first_year: int = FIRST_YEAR) -> Column:
    """Quarter label like ``2022Q2`` of a quarter_order (the inverse of ``utc_quarter_order``)."""
    year = F.floor((order - 1) / 4) + first_year
    return F.concat(year.cast("string"), F.lit("Q"), (F.pmod(order - 1, F.lit(4)) + 1).cast("string"))


def next_quarter_start(ts: Column) -> Column:
    """First instant (UTC wall clock, ``timestamp_ntz``) of the quarter after the instant's quarter."""
    start = F.date_trunc("quarter", utc_wall_clock(ts)).cast("date")
    return F.add_months(start, 3).cast("timestamp_ntz")
