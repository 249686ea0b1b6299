"""The control-chart pipeline: daily weighted harm, centred trend, kinetics and verdict.

``by`` selects the series: ``[]`` for the whole hospital, ``["unit"]`` for every
unit at once. A unit's figures then equal the pooled pipeline run on that
unit's rows alone, in a single job partitioned by unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.functions.classify import (
    STATUS_NO_DATA,
    confidence_label,
    momentum_label,
    status_color,
    status_prompt,
    tolerance_status,
)
from harmpulse.functions.formatting import rounded_level
from harmpulse.functions.scoring import harm_label
from harmpulse.operators.aggregates import daily_totals, daily_totals_of, harm_cube, materialize, pair_totals_of, sums_by
from harmpulse.operators.control import z_score
from harmpulse.operators.filters import KINETIC_MEASURES
from harmpulse.operators.hotspots import NOT_AVAILABLE, burden_pick, scalar_of
from harmpulse.operators.kinetics import centered_mean, kinematics, whole_series
from harmpulse.operators.matrix import weekly_resample
from harmpulse.sources.tables import replace_table

SERIES_COLUMNS = ["day", "weighted_score", "raw_level", "smooth", "velocity", "acceleration", "mean_val", "std_val", "ucl"]
STATUS_COLUMNS = ["latest_date", "weighted_score", "acceleration", "z_score", "status", "confidence", "color", "prompt"]
BRIEF_COLUMNS = [
    "latest_date", "weighted_score", "acceleration", "mean_val", "std_val", "ucl", "z_score", "status",
    "confidence", "momentum", "mean_harm_label", "hotspot_unit", "hotspot_category",
]


def control_series(scored: DataFrame, w: int = 7, k: int = 2, by: list[str] = ()) -> DataFrame:
    """Daily weighted total, centred trend, velocity, acceleration, baseline and upper limit per series."""
    return control_series_from_daily(daily_totals(scored, by), w, k, by)


def control_series_from_daily(daily: DataFrame, w: int = 7, k: int = 2, by: list[str] = ()) -> DataFrame:
    """The control-chart table from stored daily totals (by keys, day, weighted_score, raw_level)."""
    by = list(by)
    series = kinematics(centered_mean(daily, "weighted_score", w, by), "smooth", w, by)
    whole = whole_series(by)
    series = series.withColumns(
        {"mean_val": F.avg("weighted_score").over(whole), "std_val": F.stddev_samp("weighted_score").over(whole)}
    ).withColumn("ucl", F.col("mean_val") + F.lit(float(k)) * F.col("std_val"))
    return series.select(*by, *SERIES_COLUMNS)


def _complete() -> Column:
    cond = F.lit(True)
    for m in KINETIC_MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cond


def _verdict(series: DataFrame, k: int, by: list[str]) -> DataFrame:
    """Per series: the latest complete row and the baseline, before labelling."""
    latest = F.struct("day", "weighted_score", "acceleration", "raw_level", "mean_val", "std_val")
    return series.groupBy(*by).agg(
        F.max_by(latest, F.when(_complete(), F.col("day"))).alias("c"),
        F.max("mean_val").alias("mean_val"),
        F.max("std_val").alias("std_val"),
        F.max("ucl").alias("ucl"),
    )


def _labelled(v: DataFrame, k: int, by: list[str]) -> DataFrame:
    no_data = F.col("c.day").isNull()
    z = z_score(F.col("c.weighted_score"), F.col("c.mean_val"), F.col("c.std_val"))
    status = F.when(no_data, F.lit(STATUS_NO_DATA)).otherwise(tolerance_status(z, k))
    confidence = F.when(no_data, F.lit(NOT_AVAILABLE)).otherwise(confidence_label(F.lit(k)))
    return v.select(
        *by,
        F.col("c.day").alias("latest_date"),
        F.col("c.weighted_score").alias("weighted_score"),
        F.col("c.acceleration").alias("acceleration"),
        F.col("c.raw_level").alias("raw_level"),
        "mean_val",
        "std_val",
        "ucl",
        F.when(no_data, F.lit(0.0)).otherwise(z).alias("z_score"),
        status.alias("status"),
        confidence.alias("confidence"),
    ).withColumns({"color": status_color("status"), "prompt": status_prompt("status", "confidence")})


def strategic_status(series: DataFrame, k: int = 2, by: list[str] = ()) -> DataFrame:
    """Verdict on each series' latest complete day: z-score, status, confidence, colour and directive.

    Without a complete day: z 0, 'NO DATA', confidence 'N/A' and null figures.
    The pooled form always returns one row.
    """
    by = list(by)
    return _labelled(_verdict(series, k, by), k, by).select(*by, *STATUS_COLUMNS)


def executive_dashboard(scored: DataFrame, w: int = 7, k: int = 2, by: list[str] = ()) -> DataFrame:
    """Verdict, momentum, mean-harm label and burden hotspot per series (one row pooled).

    The daily series and the burden pairs come from one cube of sums, stored once.
    """
    return brief_from_cube(materialize(harm_cube(scored)), w, k, by)


def brief_from_cube(cube: DataFrame, w: int, k: int, by: list[str] = ()) -> DataFrame:
    """The brief per series from a stored ``harm_cube``."""
    by = list(by)
    return brief_from_parts(control_series_from_daily(daily_totals_of(cube, by), w, k, by), pair_totals_of(cube, by=by), k, by)


def stored_dashboard(scored: DataFrame, out: str, w: int = 7, k: int = 2) -> DataFrame:
    """The whole-hospital brief, with its control series, category weights and weekly matrix written under ``out``."""
    cube = replace_table(harm_cube(scored), f"{out}/daily_sums")
    series = replace_table(control_series_from_daily(daily_totals_of(cube), w, k), f"{out}/control_series")
    categories = sums_by(cube.where(F.col("category").isNotNull()), ["category"])
    replace_table(categories.select("category", F.col("weighted_score").alias("quadratic_total")), f"{out}/category_weights")
    replace_table(weekly_resample(cube), f"{out}/weekly_matrix")
    return brief_from_parts(series, pair_totals_of(cube), k)


def brief_from_parts(series: DataFrame, pairs: DataFrame, k: int = 2, by: list[str] = ()) -> DataFrame:
    """The brief from a control series and (by keys, unit, category, total) burden totals."""
    by = list(by)
    status = _labelled(_verdict(series, k, by), k, by)
    status = status.withColumns(
        {
            "momentum": F.when(F.col("status") == STATUS_NO_DATA, F.lit(NOT_AVAILABLE)).otherwise(
                momentum_label("acceleration")
            ),
            "mean_harm_label": harm_label(rounded_level("raw_level")),
        }
    )
    hot = burden_pick(pairs, "total", by)
    if not by:
        pick = scalar_of(hot, F.struct("unit", "category"))
        return status.select(
            *BRIEF_COLUMNS[:-2], pick["unit"].alias("hotspot_unit"), pick["category"].alias("hotspot_category")
        )
    joined = status.join(hot, by, "left")
    return joined.select(
        *by,
        *BRIEF_COLUMNS[:-2],
        F.coalesce(F.col("hotspot_unit"), F.lit(NOT_AVAILABLE)).alias("hotspot_unit"),
        F.coalesce(F.col("hotspot_category"), F.lit(NOT_AVAILABLE)).alias("hotspot_category"),
    )
