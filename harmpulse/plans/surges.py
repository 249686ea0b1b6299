"""Look back at accelerating harm: every surge of every unit, and what followed the warnings.

Both reports work on one stored table of daily sums per unit and category. A
surge's reports lie on the very days whose panel rows form the surge, so they
are found by unit and day, without comparing periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.functions.classify import rounded, short_tier
from harmpulse.operators.aggregates import materialize, score_sum
from harmpulse.operators.filters import drop_warmup
from harmpulse.operators.hotspots import NOT_AVAILABLE, latest_day
from harmpulse.plans.median import with_kinetics

#: The lowest linear level of a sentinel event.
SENTINEL_LEVEL = 8

SURGE_COLUMNS = [
    "unit", "start_day", "end_day", "panel_days", "total_rpn", "peak_day", "peak_acceleration",
    "tier", "running", "primary_driver", "sentinel_reports",
]


def sentinel_cube(scored: DataFrame) -> DataFrame:
    """Level sum and number of sentinel reports per day, unit and category, null names kept."""
    return scored.groupBy("day", "unit", "category").agg(
        score_sum("raw_level").alias("rpn"), F.count_if(F.col("raw_level") >= SENTINEL_LEVEL).alias("sentinels")
    )


def _unit_days(cube: DataFrame) -> DataFrame:
    sums = cube.where(F.col("unit").isNotNull()).groupBy("unit", "day")
    return sums.agg(F.sum("rpn").alias("total_rpn"), F.sum("sentinels").alias("sentinels"))


def _in_surges(panel: DataFrame) -> DataFrame:
    """The accelerating rows of a panel, with ``surge``: how many rows of the unit before them did not accelerate."""
    so_far = Window.partitionBy("unit").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rising = F.coalesce(rounded("acceleration") > 0, F.lit(False))
    numbered = panel.withColumns(
        {"rising": rising, "surge": F.count_if(~rising).over(so_far), "last_day": F.max("day").over(Window.partitionBy("unit"))}
    )
    return numbered.where("rising").drop("rising")


def surge_register(scored: DataFrame, w: int = 7) -> DataFrame:
    """One row per surge: a longest run of panel rows of one unit whose acceleration is above 0.

    Days without reports do not end a surge. The driver is the category with the
    largest level sum on the surge's days, ties by name, 'N/A' if none has a name.
    """
    cube = materialize(sentinel_cube(scored))
    rows = _in_surges(drop_warmup(with_kinetics(_unit_days(cube), w)))
    peak = F.max_by(F.struct("day", "acceleration"), F.struct(rounded("acceleration"), -F.unix_date("day")))
    surges = rows.groupBy("unit", "surge").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count(F.lit(1)).alias("panel_days"),
        F.sum("total_rpn").alias("total_rpn"),
        F.sum("sentinels").alias("sentinel_reports"),
        peak.alias("peak"),
        F.max("last_day").alias("last_day"),
    )
    named = cube.where(F.col("category").isNotNull())
    burden = rows.select("unit", "day", "surge").join(named, ["unit", "day"]).groupBy("unit", "surge", "category").agg(F.sum("rpn").alias("rpn"))
    drivers = burden.groupBy("unit", "surge").agg(F.min_by("category", F.struct((-F.col("rpn")).alias("r"), "category")).alias("driver"))
    return surges.join(drivers, ["unit", "surge"], "left").select(
        "*",
        F.col("peak.day").alias("peak_day"),
        F.col("peak.acceleration").alias("peak_acceleration"),
        short_tier("peak.acceleration").alias("tier"),
        (F.col("end_day") == F.col("last_day")).alias("running"),
        F.coalesce("driver", F.lit(NOT_AVAILABLE)).alias("primary_driver"),
    ).select(*SURGE_COLUMNS)


def early_warning_backtest(scored: DataFrame, w: int = 7, horizon: int = 7) -> DataFrame:
    """Per unit and acceleration tier: how many panel days were followed by a sentinel event within ``horizon`` days.

    The days of the last ``horizon`` days are not judged, as their week is not
    over. ``lift`` compares a tier's share with the unit's; it is null where no
    judged day was followed. An event on the day itself does not count for it.
    """
    cube = materialize(sentinel_cube(scored))
    # Read from the last day backwards, the next event is the earliest one met so far.
    later = Window.partitionBy("unit").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_event = F.min(F.when(F.col("sentinels") > 0, F.col("day"))).over(later)
    panel = drop_warmup(with_kinetics(_unit_days(cube).withColumn("next_event", next_event), w))
    judged = panel.where(F.col("day") <= F.date_sub(latest_day(cube), horizon))
    followed = F.coalesce(F.datediff("next_event", "day") <= horizon, F.lit(False))
    tiers = judged.groupBy("unit", short_tier("acceleration").alias("tier")).agg(F.count(F.lit(1)).alias("panel_days"), F.count_if(followed).alias("followed_days"))
    unit = Window.partitionBy("unit")
    return tiers.withColumns(
        {"hit_rate": F.col("followed_days") / F.col("panel_days"), "base_rate": F.sum("followed_days").over(unit) / F.sum("panel_days").over(unit)}
    ).select("unit", "tier", "panel_days", "followed_days", "hit_rate", "base_rate", F.try_divide("hit_rate", "base_rate").alias("lift"))
