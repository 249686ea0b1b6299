"""Data-quality reports on the incident log: resubmissions, unit-name variants and reporting lag.

The surveillance figures count every row as it arrives; these reports show
how much the known defects of the log (exact resubmissions, units typed in
another case or with stray spaces, reports arriving long after the event)
could move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.operators.aggregates import daily_totals

# Reports arriving more than this many days after the event count as late.
LATE_AFTER_DAYS = 30


def deduplicated_daily_totals(scored: DataFrame) -> DataFrame:
    """daily_totals with each incident_id counted once (resubmitted copies are exact copies)."""
    return daily_totals(scored.dropDuplicates(["incident_id"]))


def name_variants(incidents: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that differ from another value only by letter case, no-break spaces
    (U+00A0) or leading/trailing spaces.

    One row per such value: ``<column>_key`` (lower case, no-break spaces as
    spaces, edge spaces removed), the value as stored, and its report count.
    """
    key = F.lower(F.regexp_replace(F.regexp_replace(F.col(column), "\u00a0", " "), "^ +| +$", ""))
    values = (
        incidents.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn(f"{column}_key", key)
    )
    spelled = values.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy(f"{column}_key")))
    return spelled.where(F.col("spellings") > 1).select(f"{column}_key", column, "reports")


def unit_name_variants(incidents: DataFrame) -> DataFrame:
    """Unit names that differ only by case or spaces: unit_key, unit, reports."""
    return name_variants(incidents, "unit")


def category_name_variants(incidents: DataFrame) -> DataFrame:
    """Categories that differ only by case or spaces: category_key, category, reports."""
    return name_variants(incidents, "category")


def reporting_lag_by_unit(incidents: DataFrame) -> DataFrame:
    """Per unit: reports, late reports and the day-granular median, 90th percentile and maximum lag.

    Lag is whole days from occurrence to report (negative when a report is
    stamped before its event). A percentile p is the smallest lag d such that
    at least p of the unit's reports arrived within d days. Lags are counted
    per (unit, lag day) first, so a unit with a third of all reports is
    reduced to at most a few hundred rows before its percentiles are read.
    """
    lag = F.floor(F.timestamp_diff("SECOND", F.col("occurred_at"), F.col("reported_at")) / F.lit(86400)).cast("int")
    hist = (
        incidents.where(F.col("unit").isNotNull())
        .groupBy("unit", lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unit_window = Window.partitionBy("unit")
    ordered = unit_window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumns({"cum": F.sum("n").over(ordered), "total": F.sum("n").over(unit_window)})

    def first_lag_reaching(share: float):
        return F.min(F.when(F.col("cum") >= F.lit(share) * F.col("total"), F.col("lag_days")))

    return cum.groupBy("unit").agg(
        F.max("total").alias("reports"),
        F.sum(F.when(F.col("lag_days") > LATE_AFTER_DAYS, F.col("n")).otherwise(F.lit(0))).alias("late_reports"),
        first_lag_reaching(0.5).alias("median_lag_days"),
        first_lag_reaching(0.9).alias("p90_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )
