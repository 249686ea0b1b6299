"""Harm kinematics over daily series: smoothers and rates of change.

Frames and lags count rows, not calendar days: a day without incidents has
no row and is skipped, as the daily aggregates produce it. All windows of one
series share one partitioning and one sort, so stacked smoothing, velocity and
acceleration cost a single shuffle by the series keys. A pooled series (no
keys) is a single partition, which is safe because it runs on daily
aggregates (one row per day), never on raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(by: list[str], order: str = "day") -> WindowSpec:
    """Rows of one series in day order."""
    return (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order)


def whole_series(by: list[str]) -> WindowSpec:
    """All rows of one series, unordered (for baselines)."""
    return Window.partitionBy(*by) if by else Window.partitionBy()


def centered_mean(df: DataFrame, value: str, w: int, by: list[str] = (), out: str = "smooth") -> DataFrame:
    """Centred moving mean of ``w`` rows, shrinking at both ends so it is never null.

    Row i averages the existing rows i - floor(w/2) .. i + floor((w-1)/2).
    """
    frame = series_window(list(by)).rowsBetween(-(w // 2), (w - 1) // 2)
    return df.withColumn(out, F.avg(value).over(frame))


def trailing_median(df: DataFrame, value: str, w: int, by: list[str] = (), out: str = "rpn_smooth") -> DataFrame:
    """Exact median of the current and previous w - 1 rows; null until w rows exist.

    For even w it is the mean of the two middle values.
    """
    frame = series_window(list(by)).rowsBetween(-(w - 1), 0)
    full = F.count(F.lit(1)).over(frame) == w
    return df.withColumn(out, F.when(full, F.percentile(F.col(value).cast("double"), 0.5).over(frame)))


def rate(df: DataFrame, value: str, w: int, by: list[str] = (), out: str = "velocity") -> DataFrame:
    """(x_i - x_{i-w}) / w over rows of one series; null on the first w rows or when either is null."""
    win = series_window(list(by))
    return df.withColumn(out, (F.col(value) - F.lag(value, w).over(win)) / F.lit(float(w)))


def kinematics(df: DataFrame, value: str, w: int, by: list[str] = ()) -> DataFrame:
    """Velocity of ``value`` and acceleration of that velocity, both over w rows."""
    return rate(rate(df, value, w, by, "velocity"), "velocity", w, by, "acceleration")
