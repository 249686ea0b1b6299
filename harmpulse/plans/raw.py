"""The raw pipeline: kinetics of unsmoothed linear totals, drill-down and unit diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.functions.classify import rounded, short_tier, trajectory_direction
from harmpulse.operators.aggregates import (
    daily_linear,
    distinct_units,
    materialize,
    one_row_per_incident,
    score_sum,
    unit_category_daily_rpn,
    unit_daily_from_cube,
)
from harmpulse.operators.filters import drop_warmup
from harmpulse.operators.hotspots import (
    NOT_AVAILABLE,
    hotspot_by_raw_acceleration,
    last_row,
    latest_category_breakdown,
    latest_day,
    primary_driver,
    scalar_of,
    top_category,
)
from harmpulse.operators.kinetics import kinematics
from harmpulse.sources.tables import store_table


def global_raw_kinetics(scored: DataFrame, w: int = 7) -> DataFrame:
    """Velocity and acceleration of the whole-hospital daily linear total (null units included)."""
    return kinematics(daily_linear(scored, []), "total_rpn", w).select("day", "total_rpn", "velocity", "acceleration")


def unit_raw_kinetics(scored: DataFrame, w: int = 7) -> DataFrame:
    """Velocity and acceleration of each unit's daily linear total from the cube, warm-up rows kept."""
    daily = unit_daily_from_cube(unit_category_daily_rpn(scored))
    return kinematics(daily, "total_rpn", w, ["unit"]).select("unit", "day", "total_rpn", "velocity", "acceleration")


def raw_sums(scored: DataFrame) -> DataFrame:
    """Linear totals per day, unit and category, null keys kept, from one scan and stored once."""
    return materialize(scored.groupBy("day", "unit", "category").agg(score_sum("raw_level").alias("rpn")))


def cube_of(sums: DataFrame) -> DataFrame:
    """The daily (unit, category) cube of linear totals from ``raw_sums``."""
    return sums.where(F.col("unit").isNotNull() & F.col("category").isNotNull())


def priority_drilldown(scored: DataFrame, w: int = 7) -> DataFrame:
    """Latest global acceleration, the raw hotspot unit with its score and primary category, and freshness."""
    sums = raw_sums(scored)
    daily = sums.groupBy("day").agg(F.sum("rpn").alias("total_rpn"))
    glob = scalar_of(
        last_row(kinematics(daily, "total_rpn", w), ["day", "total_rpn", "velocity", "acceleration"]), "last"
    )
    cube = cube_of(sums)
    panel = kinematics(unit_daily_from_cube(cube), "total_rpn", w, ["unit"])
    hot = hotspot_by_raw_acceleration(panel)
    on_day = cube.join(F.broadcast(hot.select("unit", F.col("latest_date").alias("day"))), ["unit", "day"], "left_semi")
    driver = scalar_of(
        on_day.agg(F.min_by("category", F.struct((-F.col("rpn")).alias("r"), F.col("category").alias("c"))).alias("d")),
        "d",
    )
    return hot.select(
        glob["day"].alias("global_date"),
        glob["total_rpn"].cast("bigint").alias("global_total_rpn"),
        glob["velocity"].alias("global_velocity"),
        glob["acceleration"].alias("global_acceleration"),
        F.col("latest_date").alias("data_through"),
        F.col("unit").alias("hotspot_unit"),
        F.col("total_rpn").cast("bigint").alias("hotspot_total_rpn"),
        F.col("acceleration").alias("hotspot_acceleration"),
        F.coalesce(driver, F.lit(NOT_AVAILABLE)).alias("primary_driver"),
    )


def _latest_figures(scored: DataFrame, w: int) -> tuple[DataFrame, DataFrame, Column]:
    """Every unit's last figures after warm-up, the cube's rows on the data's latest day, and that day."""
    sums = raw_sums(scored)
    cube = cube_of(sums)
    panel = drop_warmup(kinematics(unit_daily_from_cube(cube), "total_rpn", w, ["unit"]))
    data_date = latest_day(sums)
    return last_row(panel, ["day", "total_rpn", "velocity", "acceleration"], ["unit"]), latest_category_breakdown(cube, data_date), data_date


def unit_diagnosis(scored: DataFrame, w: int = 7) -> DataFrame:
    """Every unit's latest raw figures after warm-up, tier, trajectory and primary category."""
    last, breakdown, data_date = _latest_figures(scored, w)
    a = F.col("last.acceleration")
    return primary_driver(last, breakdown).select(
        "unit",
        F.col("last.day").alias("as_of_date"),
        F.col("last.total_rpn").cast("bigint").alias("total_rpn"),
        F.col("last.velocity").alias("velocity"),
        a.alias("acceleration"),
        short_tier(a).alias("tier"),
        trajectory_direction(a).alias("direction"),
        F.abs(a).alias("magnitude"),
        data_date.alias("data_date"),
        "primary_driver",
    )


def audit_worklist(scored: DataFrame, w: int = 7, days: int = 3) -> DataFrame:
    """The reports to audit now: the last ``days`` calendar days of every accelerating unit's primary category.

    The verdicts come from daily sums. Only then are whole reports read, and of
    those only the last days'. Copies of a report give one row.
    """
    last, breakdown, data_date = _latest_figures(scored, w)
    rising = last.where(rounded("last.acceleration") > 0).select("unit", F.col("last.acceleration").alias("acceleration"))
    picks = store_table(rising.join(top_category(breakdown), "unit").withColumnRenamed("driver", "category"), "audit-picks")
    recent = scored.where(F.col("occurred_at") >= F.date_sub(data_date, days - 1).cast("timestamp_ntz"))
    found = one_row_per_incident(recent, ["unit", "category", "occurred_at", "reported_at", "harm_level", "narrative"])
    return found.join(picks, ["unit", "category"]).select(
        "incident_id", "unit", "category", "acceleration", "occurred_at", "reported_at", "harm_level", "narrative"
    )


def drivers_on_latest_day(scored: DataFrame) -> DataFrame:
    """Every unit's primary category on the data's latest day ('N/A' without rows that day)."""
    return primary_driver(distinct_units(scored), breakdown_on_latest_day(scored))


def breakdown_on_latest_day(scored: DataFrame) -> DataFrame:
    """The cube's rows on the data's latest day; only that day's reports are read and summed."""
    midnight = latest_day(scored).cast("timestamp_ntz")
    return unit_category_daily_rpn(scored.where(F.col("occurred_at") >= midnight))
