"""Row filters: period, scope, warm-up and completeness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.functions.scoring import occurrence_day

KINETIC_MEASURES = ["weighted_score", "raw_level", "smooth", "velocity", "acceleration"]


def _ntz(value: dt.datetime):
    """A TIMESTAMP_NTZ literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def filter_period_days(df: DataFrame, start: dt.date | None, end: dt.date | None, ts: str = "occurred_at") -> DataFrame:
    """Rows whose calendar day of occurrence is in [start, end], at any time of day.

    Without both bounds nothing is filtered. The bounds become a timestamp
    range on the stored column, so the predicate reaches the Parquet scan.
    """
    if start is None or end is None:
        return df
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return df.where((F.col(ts) >= _ntz(lo)) & (F.col(ts) < _ntz(hi)))


def filter_period_timestamps(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "occurred_at") -> DataFrame:
    """Rows with start <= occurrence <= end compared as timestamps (midnight bounds exclude later times on the end day)."""
    return df.where(F.col(ts).between(_ntz(start), _ntz(end)))


def filter_scope(df: DataFrame, unit: str | None) -> DataFrame:
    """Rows of one unit, compared exactly as stored; all rows when no unit is given."""
    return df if unit is None else df.where(F.col("unit") == F.lit(unit))


def drop_warmup(panel: DataFrame) -> DataFrame:
    """Rows of a kinetic panel that already have an acceleration."""
    return panel.where(F.col("acceleration").isNotNull())


def complete_rows(series: DataFrame, measures: list[str] = KINETIC_MEASURES) -> DataFrame:
    """Days on which every kinetic measure is present."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return series.where(cond)


__all__ = [
    "KINETIC_MEASURES",
    "complete_rows",
    "drop_warmup",
    "filter_period_days",
    "filter_period_timestamps",
    "filter_scope",
    "occurrence_day",
]
