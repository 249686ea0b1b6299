"""Display labels of dates and numbers, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmpulse.functions._util import ColumnOrName, as_col


def month_day(day: ColumnOrName) -> Column:
    """'MM/dd', as on the weekly matrix axis (repeats across years)."""
    return F.date_format(as_col(day), "MM/dd")


def long_date(day: ColumnOrName) -> Column:
    """'dd MMM yyyy' with an English month, as in report headers."""
    return F.date_format(as_col(day), "dd MMM yyyy")


def iso_date(day: ColumnOrName) -> Column:
    """'yyyy-MM-dd'."""
    return F.date_format(as_col(day), "yyyy-MM-dd")


def fixed_decimals(value: ColumnOrName, places: int) -> Column:
    """Fixed-point text without grouping, rounding the exact binary value half to even.

    A negative value that rounds to zero keeps its sign ('-0.00').
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", as_col(value).cast("double"), F.lit(pattern))


def grouped_integer(value: ColumnOrName) -> Column:
    """Integer text with ',' every three digits ('12,045')."""
    return F.format_number(as_col(value), 0)


def rounded_level(level: ColumnOrName) -> Column:
    """Mean harm level rounded to the nearest integer, exact halves to even."""
    return F.bround(as_col(level), 0).cast("int")
