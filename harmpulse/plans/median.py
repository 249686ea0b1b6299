"""The median pipeline: per-unit trailing medians of daily linear harm and their kinetics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmpulse.functions.classify import acceleration_tier, tier_headline, trajectory_direction
from harmpulse.operators.aggregates import harm_cube, kinetics_rollup, materialize, pair_totals_of, sums_by, unit_daily_rpn
from harmpulse.operators.control import is_anomaly
from harmpulse.operators.filters import drop_warmup, filter_period_timestamps, filter_scope
from harmpulse.operators.hotspots import (
    NOT_AVAILABLE,
    burden_pick,
    hotspot_by_acceleration,
    latest_snapshot,
    rows_of_series,
    scalar_of,
    top_by_acceleration,
)
from harmpulse.operators.kinetics import kinematics, trailing_median
from harmpulse.operators.matrix import weekly_resample
from harmpulse.sources.tables import replace_table

PANEL_COLUMNS = ["unit", "day", "total_rpn", "rpn_smooth", "velocity", "acceleration"]
HOTSPOT_COLUMNS = [*PANEL_COLUMNS[:1], "latest_date", *PANEL_COLUMNS[2:], "tier", "history_days"]


def unit_kinetics(scored: DataFrame, w: int = 7, keep_warmup: bool = False) -> DataFrame:
    """Per unit: daily linear totals, trailing median, velocity and acceleration over w rows."""
    return panel_from_daily(unit_daily_rpn(scored), w, keep_warmup)


def with_kinetics(daily: DataFrame, w: int = 7) -> DataFrame:
    """Per-unit daily linear totals (unit, day, total_rpn, any others) with trailing median, velocity and acceleration."""
    return kinematics(trailing_median(daily, "total_rpn", w, ["unit"]), "rpn_smooth", w, ["unit"])


def panel_from_daily(daily: DataFrame, w: int = 7, keep_warmup: bool = False) -> DataFrame:
    """The median panel from stored per-unit daily linear totals (unit, day, total_rpn)."""
    panel = with_kinetics(daily, w).select(*PANEL_COLUMNS)
    return panel if keep_warmup else drop_warmup(panel)


def unit_daily_of(cube: DataFrame) -> DataFrame:
    """``unit_daily_rpn`` from a stored ``harm_cube``."""
    return sums_by(cube.where(F.col("unit").isNotNull()), ["unit", "day"]).select("unit", "day", F.col("level_sum").alias("total_rpn"))


def hotspot_brief(panel: DataFrame) -> DataFrame:
    """The unit accelerating fastest on the panel's latest day, its figures, tier and history length."""
    counted = panel.withColumn("history_days", rows_of_series(panel))
    snap = latest_snapshot(counted)
    pick = top_by_acceleration(snap, [*PANEL_COLUMNS, "history_days"])
    return pick.where(F.col("pick").isNotNull()).select(
        F.col("pick.unit").alias("unit"),
        F.col("pick.day").alias("latest_date"),
        *[F.col(f"pick.{c}").alias(c) for c in PANEL_COLUMNS[2:]],
        acceleration_tier(F.col("pick.acceleration")).alias("tier"),
        F.col("pick.history_days").cast("bigint").alias("history_days"),
    )


def hotspot_history(panel: DataFrame) -> DataFrame:
    """Every panel row of the hotspot unit, with the hotspot's latest acceleration and tier.

    The hotspot is at most one row, so broadcasting it is bounded by construction.
    """
    hot = hotspot_by_acceleration(panel).select("unit", F.col("acceleration").alias("hotspot_acceleration"))
    return panel.join(F.broadcast(hot), "unit").withColumn(
        "tier", acceleration_tier("hotspot_acceleration")
    ).select(*PANEL_COLUMNS, "hotspot_acceleration", "tier")


def export_hotspot_history(panel: DataFrame, path: str) -> DataFrame:
    """Write the hotspot history to ``path`` partitioned by unit, replacing any earlier export."""
    return replace_table(hotspot_history(panel), path, ["unit"])


def _latest_labels(prefix: str = "last") -> list:
    a = F.col(f"{prefix}.acceleration")
    return [
        F.col(f"{prefix}.day").alias("latest_date"),
        F.col(f"{prefix}.total_rpn").cast("bigint").alias("total_rpn"),
        F.col(f"{prefix}.rpn_smooth").alias("rpn_smooth"),
        a.alias("acceleration"),
        trajectory_direction(a).alias("direction"),
        F.abs(a).alias("magnitude"),
        tier_headline(acceleration_tier(a)).alias("headline"),
    ]


def _trend_and_linear_hotspot(scored: DataFrame, unit: str | None, start: dt.datetime, end: dt.datetime, w: int):
    """A unit's median panel, or the roll-up of all units, with the linear burden hotspot as a struct scalar."""
    kept = filter_scope(filter_period_timestamps(scored, start, end), unit)
    cube = materialize(harm_cube(kept))
    panel = panel_from_daily(unit_daily_of(cube), w)
    hot = burden_pick(pair_totals_of(cube, "level_sum"), "total")
    return panel if unit is not None else kinetics_rollup(panel), scalar_of(hot, F.struct("unit", "category"))


def trend_brief(scored: DataFrame, start: dt.datetime, end: dt.datetime, w: int = 7, unit: str | None = None) -> DataFrame:
    """Brief on one unit or the whole hospital over a timestamp period, with the linear burden hotspot."""
    view, hot = _trend_and_linear_hotspot(scored, unit, start, end, w)
    last = view.agg(F.max_by(F.struct("day", "total_rpn", "rpn_smooth", "acceleration"), "day").alias("last"))
    return last.where(F.col("last").isNotNull()).select(
        *_latest_labels(), hot["unit"].alias("hotspot_unit"), hot["category"].alias("hotspot_category")
    )


def anomaly_brief(
    scored: DataFrame, unit: str | None, start: dt.datetime, end: dt.datetime, w: int = 15
) -> DataFrame:
    """The trend brief with the 2-sigma acceleration band of its unit or the whole hospital and an anomaly flag."""
    view, hot = _trend_and_linear_hotspot(scored, unit, start, end, w)
    return _latest_with_band(view).select("*", hot["unit"].alias("hotspot_unit"), hot["category"].alias("hotspot_category"))


def _latest_with_band(view: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per scope of a view: its latest figures, its 2-sigma acceleration band and whether the latest day lies outside."""
    agg = view.groupBy(*by).agg(
        F.max_by(F.struct("day", "total_rpn", "rpn_smooth", "acceleration"), "day").alias("last"),
        F.avg("acceleration").alias("accel_mean"),
        F.stddev_samp("acceleration").alias("accel_std"),
    ).withColumns(
        {
            "lower": F.col("accel_mean") - F.lit(2.0) * F.col("accel_std"),
            "upper": F.col("accel_mean") + F.lit(2.0) * F.col("accel_std"),
        }
    )
    return agg.where(F.col("last").isNotNull()).select(
        *by, *_latest_labels(), "accel_mean", "accel_std", "lower", "upper", is_anomaly(F.col("last.acceleration"), "upper").alias("is_anomaly")
    )


HOSPITAL_SCOPE, UNIT_SCOPE = "Whole Hospital", "Single Unit"


def trend_dashboard(scored: DataFrame, start: dt.datetime, end: dt.datetime, out: str, w: int = 7) -> DataFrame:
    """The median dashboard of the whole hospital and of every unit over a timestamp-bounded period.

    One pass over the reports gives the daily sums that everything else reads.
    Written under ``out``: ``views`` (every scope's daily rows; the hospital's
    are the roll-up of its units), ``weekly_matrix`` (linear totals by unit and
    week) and ``category_totals``. A rerun replaces them.
    """
    cube = replace_table(harm_cube(filter_period_timestamps(scored, start, end)), f"{out}/daily_sums")
    panel = panel_from_daily(unit_daily_of(cube), w)
    scope = lambda name, unit: [F.lit(name).alias("scope"), unit.alias("unit")]
    figures = ["day", "total_rpn", "rpn_smooth", "acceleration"]
    panel = replace_table(panel.select(*scope(UNIT_SCOPE, F.col("unit")), *figures), f"{out}/unit_views")
    hospital = kinetics_rollup(panel).select(*scope(HOSPITAL_SCOPE, F.lit(None).cast("string")), *figures)
    views = replace_table(panel.unionByName(hospital), f"{out}/views")
    replace_table(weekly_resample(cube, "level_sum"), f"{out}/weekly_matrix")
    categories = sums_by(cube.where(F.col("category").isNotNull()), ["category"])
    replace_table(categories.select("category", F.col("level_sum").alias("linear_total")), f"{out}/category_totals")

    pairs = pair_totals_of(cube, "level_sum")
    everywhere = burden_pick(pairs, "total").select(*scope(HOSPITAL_SCOPE, F.lit(None).cast("string")), F.col("unit").alias("hotspot_unit"), F.col("category").alias("hotspot_category"))
    single = burden_pick(pairs.withColumn("_unit", F.col("unit")), "total", ["_unit"]).select(*scope(UNIT_SCOPE, F.col("_unit")), "hotspot_unit", "hotspot_category")
    hot = everywhere.unionByName(single).withColumnsRenamed({"scope": "_scope", "unit": "_unit"})
    briefs = _latest_with_band(views, ["scope", "unit"])
    return briefs.join(hot, (F.col("scope") == F.col("_scope")) & F.col("unit").eqNullSafe(F.col("_unit")), "left").select(
        *briefs.columns,
        F.coalesce("hotspot_unit", F.lit(NOT_AVAILABLE)).alias("hotspot_unit"),
        F.coalesce("hotspot_category", F.lit(NOT_AVAILABLE)).alias("hotspot_category"),
    )


__all__ = [
    "anomaly_brief",
    "export_hotspot_history",
    "hotspot_brief",
    "hotspot_history",
    "kinetics_rollup",
    "latest_snapshot",
    "trend_brief",
    "trend_dashboard",
    "unit_kinetics",
]
