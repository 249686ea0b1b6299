"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the stored tables (``incidents``, ``incident_csv``,
``brief_requests``) from ``tables_dir`` and returns a lazy DataFrame; jobs that
store results write them under the session's shared checkpoint folder and
return what they stored. Parameters are keyword arguments whose defaults are
the standard surveillance settings: window w = 7 rows, k = 2 sigma, whole
hospital, whole period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmpulse.functions import classify as C
from harmpulse.functions.formatting import fixed_decimals, grouped_integer, iso_date, long_date, month_day, rounded_level
from harmpulse.functions.scoring import harm_label as harm_label_of
from harmpulse.functions.scoring import score_linear as linear_of
from harmpulse.functions.scoring import score_quadratic as quadratic_of
from harmpulse.functions.scoring import with_scores
from harmpulse.operators import aggregates as A
from harmpulse.operators import filters as FL
from harmpulse.operators import hotspots as H
from harmpulse.operators import matrix as M
from harmpulse.operators.control import acceleration_band as band_of
from harmpulse.operators.control import baseline_stats as baseline_of
from harmpulse.operators.control import is_anomaly, upper_control_limits, z_score as z_of
from harmpulse.operators.kinetics import centered_mean, rate, trailing_median
from harmpulse.operators.positions import with_position
from harmpulse.plans import cleaning as CL
from harmpulse.plans import dashboard as D
from harmpulse.plans import median as MD
from harmpulse.plans import periods as PR
from harmpulse.plans import raw as R
from harmpulse.plans import quality as Q
from harmpulse.plans import requests as RQ
from harmpulse.plans import surges as SG
from harmpulse.plans.replay import verdict_replay as replay_verdicts
from harmpulse.sources.csv_files import read_csv_lines
from harmpulse.sources.csv_lines import ingest_incident_lines
from harmpulse import streaming as ST
from harmpulse.sources.tables import current_version, note_files, read_brief_requests, read_incident_csv, read_incidents, replace_table, stream_state, table_path, work_folder

STORED_COLUMNS = ["incident_id", "occurred_at", "unit", "category", "harm_level"]
FOCUS_UNIT = "Emergency Dept"


def scored_incidents(
    spark: SparkSession, tables_dir: str, unit: str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Incidents of a unit and day period (by default all) with day, raw_level and weighted_score attached."""
    kept = FL.filter_scope(FL.filter_period_days(read_incidents(spark, tables_dir), start, end), unit)
    return with_scores(kept)


# ---- scoring and filters -------------------------------------------------------------------


def load_scored_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every report once and store the table the reports share; a rerun replaces it."""
    scored = scored_incidents(spark, tables_dir).select(
        "incident_id", "occurred_at", "day", "unit", "category", "harm_level", "raw_level", "weighted_score"
    )
    return replace_table(scored, work_folder(spark, "scored_incidents", tables_dir))


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's linear harm level 1..9 (null for anything but an exact grade A..I)."""
    return read_incidents(spark, tables_dir).select("incident_id", "harm_level", linear_of().alias("raw_level"))


def score_quadratic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's quadratic harm weight (level squared)."""
    return read_incidents(spark, tables_dir).select("incident_id", "harm_level", quadratic_of().alias("weighted_score"))


def harm_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's clinical harm label."""
    rows = read_incidents(spark, tables_dir).select("incident_id", linear_of().alias("raw_level"))
    return rows.withColumn("harm_label", harm_label_of("raw_level"))


def filter_period_days(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Reports whose calendar day of occurrence lies in [start, end]."""
    return FL.filter_period_days(read_incidents(spark, tables_dir), start, end).select(*STORED_COLUMNS)


def filter_period_timestamps(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2024, 6, 30),
) -> DataFrame:
    """Reports with start <= occurred_at <= end as timestamps."""
    return FL.filter_period_timestamps(read_incidents(spark, tables_dir), start, end).select(*STORED_COLUMNS)


def filter_scope(spark: SparkSession, tables_dir: str, unit: str | None = FOCUS_UNIT) -> DataFrame:
    """Reports of one unit (exact match), or all reports when unit is None."""
    return FL.filter_scope(read_incidents(spark, tables_dir), unit).select(*STORED_COLUMNS)


# ---- aggregates ----------------------------------------------------------------------------


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-hospital daily weighted totals and mean levels."""
    return A.daily_totals(scored_incidents(spark, tables_dir))


def global_daily_rpn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-hospital daily linear totals."""
    return A.global_daily_rpn(scored_incidents(spark, tables_dir))


def unit_daily_rpn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and day linear totals."""
    return A.unit_daily_rpn(scored_incidents(spark, tables_dir))


def unit_category_daily_rpn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily unit x category cube of linear totals."""
    return A.unit_category_daily_rpn(scored_incidents(spark, tables_dir))


def unit_daily_from_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube summed over categories."""
    return A.unit_daily_from_cube(A.unit_category_daily_rpn(scored_incidents(spark, tables_dir)))


def unit_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period totals per unit and category with both scores."""
    return A.unit_category_totals(scored_incidents(spark, tables_dir))


def category_distribution(
    spark: SparkSession, tables_dir: str, unit: str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Totals per category with both scores: the harm distribution of a unit and day period."""
    return A.category_distribution(scored_incidents(spark, tables_dir, unit, start, end))


def kinetics_rollup(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Daily roll-up of the warmed-up median panel across units."""
    return A.kinetics_rollup(MD.unit_kinetics(scored_incidents(spark, tables_dir), w))


def distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct units with their 1-based position in code-point order."""
    units = A.distinct_units(scored_incidents(spark, tables_dir))
    return with_position(units, ["unit"]).select("unit", F.col("position").cast("int").alias("position"))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last calendar day of occurrence."""
    return A.date_bounds(scored_incidents(spark, tables_dir))


def baseline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample std of the unsmoothed daily weighted totals, and the day count."""
    return baseline_of(A.daily_totals(scored_incidents(spark, tables_dir)))


def upper_control_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper control limit of the daily weighted total for each tolerance mode."""
    return upper_control_limits(baseline_of(A.daily_totals(scored_incidents(spark, tables_dir))))


def acceleration_band(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """2-sigma band of the whole-hospital roll-up acceleration."""
    return band_of(A.kinetics_rollup(MD.unit_kinetics(scored_incidents(spark, tables_dir), w)))


# ---- matrices ------------------------------------------------------------------------------


def daily_unit_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form day x unit weighted totals, missing cells 0."""
    return M.daily_unit_pivot(scored_incidents(spark, tables_dir))


def weekly_resample(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    score: str = "weighted_score",
) -> DataFrame:
    """Monday-to-Sunday totals per unit, empty weeks 0; ``score`` may be ``raw_level`` for linear ones."""
    return M.weekly_resample(scored_incidents(spark, tables_dir, unit, start, end), score)


def weekly_matrix(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    score: str = "weighted_score",
) -> DataFrame:
    """Wide unit x week intensity matrix, one column per week of the kept reports' span."""
    weekly = weekly_resample(spark, tables_dir, unit, start, end, score)
    span = weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi")).first()
    weeks = []
    if span["lo"] is not None:
        d = span["lo"]
        while d <= span["hi"]:
            weeks.append(d)
            d += dt.timedelta(days=7)
    return M.weekly_matrix(weekly, weeks)


# ---- windows -------------------------------------------------------------------------------


def smooth_centered_mean(spark: SparkSession, tables_dir: str, w: int = 15) -> DataFrame:
    """Centred moving mean of the daily weighted total."""
    daily = A.daily_totals(scored_incidents(spark, tables_dir))
    return centered_mean(daily, "weighted_score", w).select("day", "weighted_score", "smooth")


def smooth_trailing_median(spark: SparkSession, tables_dir: str, w: int = 3) -> DataFrame:
    """Exact trailing median of each unit's daily linear total, warm-up rows kept."""
    daily = A.unit_daily_rpn(scored_incidents(spark, tables_dir))
    return trailing_median(daily, "total_rpn", w, ["unit"]).select("unit", "day", "total_rpn", "rpn_smooth")


def velocity_smoothed(spark: SparkSession, tables_dir: str, w: int = 3) -> DataFrame:
    """Rate of change of the centred daily trend."""
    daily = A.daily_totals(scored_incidents(spark, tables_dir))
    return rate(centered_mean(daily, "weighted_score", w), "smooth", w).select("day", "smooth", "velocity")


def acceleration_smoothed(spark: SparkSession, tables_dir: str, w: int = 15) -> DataFrame:
    """Rate of change of the centred-trend velocity."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return series.select("day", "velocity", "acceleration")


def unit_velocity(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Per-unit velocity of the trailing median, warm-up rows kept."""
    panel = MD.unit_kinetics(scored_incidents(spark, tables_dir), w, keep_warmup=True)
    return panel.select("unit", "day", "total_rpn", "rpn_smooth", "velocity")


def unit_acceleration(spark: SparkSession, tables_dir: str, w: int = 15) -> DataFrame:
    """The median pipeline with the strategic window, warm-up rows dropped."""
    return MD.unit_kinetics(scored_incidents(spark, tables_dir), w)


def global_raw_kinetics(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Velocity and acceleration of the unsmoothed whole-hospital linear total."""
    return R.global_raw_kinetics(scored_incidents(spark, tables_dir), w)


def unit_raw_kinetics(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Velocity and acceleration of each unit's unsmoothed linear total, warm-up rows kept."""
    return R.unit_raw_kinetics(scored_incidents(spark, tables_dir), w)


def drop_warmup(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The raw unit panel without its warm-up rows."""
    return FL.drop_warmup(R.unit_raw_kinetics(scored_incidents(spark, tables_dir), w))


def complete_rows(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Control-series days on which every measure is present."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return FL.complete_rows(series).select("day", *FL.KINETIC_MEASURES)


# ---- control chart -------------------------------------------------------------------------


def control_series(
    spark: SparkSession,
    tables_dir: str,
    w: int = 7,
    k: int = 2,
    unit: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The control-chart table of a unit and day period, by default the whole hospital's."""
    return D.control_series(scored_incidents(spark, tables_dir, unit, start, end), w, k)


def unit_control_series(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The control-chart table of every unit, each with its own windows and baseline."""
    return D.control_series(scored_incidents(spark, tables_dir), w, k, ["unit"])


def z_score(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Every day's z-score against the whole-series baseline."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return series.select("day", "weighted_score", z_of("weighted_score", "mean_val", "std_val").alias("z_score"))


def tolerance_status(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """Every day's one-sided tolerance status."""
    z = z_score(spark, tables_dir, w)
    return z.select("day", "z_score", C.tolerance_status("z_score", k).alias("status"))


def status_directive(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """Every day's action word, colour code and directive sentence."""
    status = tolerance_status(spark, tables_dir, w, k)
    conf = C.confidence_label(F.lit(k))
    return status.select(
        "day",
        "status",
        C.status_action("status").alias("action"),
        C.status_color("status").alias("color"),
        C.status_prompt("status", conf).alias("prompt"),
    )


def momentum_label(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Every day's momentum word."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return series.select("day", "acceleration", C.momentum_label("acceleration").alias("momentum"))


def momentum_context(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Every day's momentum sentence."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return series.select("day", "acceleration", C.momentum_context("acceleration").alias("context"))


def latest_row(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The last row of the whole-hospital control series."""
    series = D.control_series(scored_incidents(spark, tables_dir), w, k)
    last = H.last_row(series, D.SERIES_COLUMNS)
    return last.where(F.col("last").isNotNull()).select("last.*")


def strategic_status(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The verdict on the latest complete day of the whole-hospital series."""
    return D.strategic_status(D.control_series(scored_incidents(spark, tables_dir), w, k), k)


def unit_strategic_status(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The verdict of every unit in one job."""
    return D.strategic_status(D.control_series(scored_incidents(spark, tables_dir), w, k, ["unit"]), k, ["unit"])


def executive_brief(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = FOCUS_UNIT,
    start: dt.date | None = dt.date(2025, 1, 1),
    end: dt.date | None = dt.date(2025, 12, 31),
    w: int = 15,
    k: int = 3,
) -> DataFrame:
    """Brief for one scope and day period: filter first, then the dashboard on the kept rows."""
    rows = FL.filter_scope(FL.filter_period_days(read_incidents(spark, tables_dir), start, end), unit)
    return D.executive_dashboard(with_scores(rows), w, k)


def unit_executive_briefs(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The brief of every unit scope at once."""
    return D.executive_dashboard(scored_incidents(spark, tables_dir), w, k, ["unit"])


def executive_dashboard(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The whole-hospital dashboard run; stores its control series, category weights and weekly matrix.

    The reports are scanned once, into a stored cube of daily sums that every
    output then reads. The control series is stored next and the verdict is
    read from it. A rerun replaces all outputs.
    """
    out = work_folder(spark, "executive_dashboard", tables_dir)
    return D.stored_dashboard(scored_incidents(spark, tables_dir), out, w, k)


def verdict_replay(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """The hospital's verdict as shown on every past reporting day, beside the one that late reports have since settled."""
    return replay_verdicts(scored_incidents(spark, tables_dir), w, k)


# ---- labels --------------------------------------------------------------------------------


def sigma_from_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's sigma multiplier."""
    return read_brief_requests(spark, tables_dir).select(
        "request_id", "tolerance_mode", C.sigma_from_mode("tolerance_mode").alias("k")
    )


def confidence_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's confidence wording."""
    k = sigma_from_mode(spark, tables_dir)
    return k.select("request_id", "k", C.confidence_label("k").alias("confidence"))


def mean_harm_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean harm level rounded half to even, and its label."""
    daily = A.daily_totals(scored_incidents(spark, tables_dir))
    return daily.select("day", "raw_level", rounded_level("raw_level").alias("rounded_level")).withColumn(
        "label", harm_label_of("rounded_level")
    )


def date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header and matrix date labels of every day."""
    daily = A.daily_totals(scored_incidents(spark, tables_dir))
    return daily.select(
        "day", month_day("day").alias("month_day"), long_date("day").alias("long_date"), iso_date("day").alias("iso_date")
    )


def number_labels(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Display strings of each day's velocity, trend and total."""
    series = D.control_series(scored_incidents(spark, tables_dir), w)
    return series.select(
        "day",
        fixed_decimals("velocity", 2).alias("velocity_2dp"),
        fixed_decimals("smooth", 0).alias("smooth_0dp"),
        grouped_integer("weighted_score").alias("total_grouped"),
    )


def action_narrative(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """Title and recommendation text of the whole-hospital brief and of every unit's brief."""
    cube = A.materialize(A.harm_cube(scored_incidents(spark, tables_dir)))
    hospital = D.brief_from_cube(cube, w, k).withColumn("scope", F.lit("Whole Hospital"))
    units = D.brief_from_cube(cube, w, k, ["unit"]).withColumnRenamed("unit", "scope")
    briefs = hospital.unionByName(units)
    title = F.concat(F.col("scope"), F.lit(": harm report"))
    recommendation = F.format_string(
        "Status %s (z %s, %s confidence) with %s momentum over a %d-day window. "
        "Most harm comes from reports of %s by %s. Latest daily weighted harm: %s.",
        F.col("status"),
        F.coalesce(fixed_decimals("z_score", 2), F.lit("n/a")),
        F.col("confidence"),
        F.lower(F.col("momentum")),
        F.lit(w),
        F.col("hotspot_category"),
        F.col("hotspot_unit"),
        F.coalesce(grouped_integer("weighted_score"), F.lit("n/a")),
    )
    return briefs.select("scope", "latest_date", "status", title.alias("title"), recommendation.alias("recommendation"))


# ---- median pipeline -----------------------------------------------------------------------


def unit_kinetics(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The median pipeline for every unit, warm-up rows dropped."""
    return MD.unit_kinetics(scored_incidents(spark, tables_dir), w)


def acceleration_tier(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Tier of every median-panel row."""
    panel = MD.unit_kinetics(scored_incidents(spark, tables_dir), w)
    return panel.select("unit", "day", "acceleration", C.acceleration_tier("acceleration").alias("tier"))


def tier_headline(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Headline of every median-panel row's tier."""
    panel = MD.unit_kinetics(scored_incidents(spark, tables_dir), w)
    headline = C.tier_headline(C.acceleration_tier("acceleration"))
    return panel.select("unit", "day", headline.alias("headline"), F.lower(headline).alias("headline_lower"))


def trajectory(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Direction, wording and magnitude of every median-panel row's acceleration."""
    panel = MD.unit_kinetics(scored_incidents(spark, tables_dir), w)
    return panel.select(
        "unit",
        "day",
        C.trajectory_direction("acceleration").alias("direction"),
        C.trajectory_wording("acceleration").alias("wording"),
        F.abs("acceleration").alias("magnitude"),
    )


def acceleration_anomaly(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Roll-up days whose absolute acceleration exceeds the upper 2-sigma band limit."""
    roll = A.kinetics_rollup(MD.unit_kinetics(scored_incidents(spark, tables_dir), w))
    upper = H.scalar_of(band_of(roll), "upper")
    return roll.select("day", "acceleration", upper.alias("upper")).withColumn(
        "is_anomaly", is_anomaly("acceleration", "upper")
    )


def latest_snapshot(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Median-panel rows on the panel's latest day."""
    return H.latest_snapshot(MD.unit_kinetics(scored_incidents(spark, tables_dir), w))


def hotspot_by_acceleration(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The fastest-accelerating unit on the median panel's latest day."""
    return H.hotspot_by_acceleration(MD.unit_kinetics(scored_incidents(spark, tables_dir), w))


def hotspot_brief(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The fastest-accelerating unit with its figures, tier and history length."""
    return MD.hotspot_brief(MD.unit_kinetics(scored_incidents(spark, tables_dir), w))


def hotspot_series(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The full median-panel history of the hotspot unit."""
    return MD.hotspot_history(MD.unit_kinetics(scored_incidents(spark, tables_dir), w)).select(*MD.PANEL_COLUMNS)


def batch_hotspot_export(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Export the hotspot unit's kinetic history with its tier, partitioned by unit; a rerun replaces it."""
    panel = MD.unit_kinetics(scored_incidents(spark, tables_dir), w)
    return MD.export_hotspot_history(panel, work_folder(spark, "hotspot_export", tables_dir))


def trend_brief(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2022, 1, 1),
    end: dt.datetime = dt.datetime(2026, 12, 1),
    w: int = 7,
    unit: str | None = None,
) -> DataFrame:
    """Median trend brief of one unit or the whole hospital over a timestamp-bounded period."""
    return MD.trend_brief(scored_incidents(spark, tables_dir), start, end, w, unit)


def anomaly_brief(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = FOCUS_UNIT,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2025, 12, 31),
    w: int = 15,
) -> DataFrame:
    """The trend brief of one unit, or of the whole hospital with None, with its acceleration band and anomaly flag."""
    return MD.anomaly_brief(scored_incidents(spark, tables_dir), unit, start, end, w)


def trend_dashboard(
    spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2023, 1, 1), end: dt.datetime = dt.datetime(2027, 1, 1), w: int = 7
) -> DataFrame:
    """The median dashboard of the whole hospital and every unit; stores each scope's view and the totals behind it."""
    return MD.trend_dashboard(scored_incidents(spark, tables_dir), start, end, work_folder(spark, "trend_dashboard", tables_dir), w)


def surge_register(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Every past and running surge of every unit, with its length, peak, harm and main category."""
    return SG.surge_register(scored_incidents(spark, tables_dir), w)


def early_warning_backtest(spark: SparkSession, tables_dir: str, w: int = 7, horizon: int = 7) -> DataFrame:
    """How often each unit's acceleration tiers were followed by a sentinel event within ``horizon`` days."""
    return SG.early_warning_backtest(scored_incidents(spark, tables_dir), w, horizon)


def monthly_board_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harm per month of the hospital and of every unit, and whether more reports or worse ones changed it."""
    return PR.monthly_board_report(scored_incidents(spark, tables_dir))


def unit_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units compared year by year with what their mix of incident categories explains."""
    return PR.unit_benchmark(scored_incidents(spark, tables_dir))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable phases of every unit's weekly harm, each with its own control limit."""
    return PR.level_shifts(weekly_resample(spark, tables_dir))


# ---- raw pipeline --------------------------------------------------------------------------


def hotspot_by_raw_acceleration(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """The unit with the largest raw acceleration on the raw panel's latest day."""
    cube = R.cube_of(R.raw_sums(scored_incidents(spark, tables_dir)))
    return H.hotspot_by_raw_acceleration(R.kinematics(A.unit_daily_from_cube(cube), "total_rpn", w, ["unit"]))


def latest_category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's category scores on the data's latest day."""
    return R.breakdown_on_latest_day(scored_incidents(spark, tables_dir))


def primary_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's category with the most linear harm on the data's latest day."""
    return R.drivers_on_latest_day(scored_incidents(spark, tables_dir))


def priority_drilldown(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Automatic drill-down on raw scores."""
    return R.priority_drilldown(scored_incidents(spark, tables_dir), w)


def unit_diagnosis(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Diagnosis of every unit on raw scores."""
    return R.unit_diagnosis(scored_incidents(spark, tables_dir), w)


def audit_worklist(spark: SparkSession, tables_dir: str, w: int = 7, days: int = 3) -> DataFrame:
    """The last days' reports in the primary category of every accelerating unit."""
    return R.audit_worklist(scored_incidents(spark, tables_dir), w, days)


# ---- ordering ------------------------------------------------------------------------------


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-unit daily series in (unit, day) order with an explicit position."""
    daily = A.unit_daily_rpn(scored_incidents(spark, tables_dir))
    return with_position(daily, ["unit", "day"]).select("position", "unit", "day", "total_rpn")


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harm distribution from the smallest to the largest quadratic total."""
    dist = A.category_distribution(scored_incidents(spark, tables_dir)).select("category", "quadratic_total")
    return with_position(dist, ["quadratic_total", "category"]).select("position", "category", "quadratic_total")


def hotspot_by_burden(
    spark: SparkSession,
    tables_dir: str,
    unit: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    score: str = "weighted_score",
) -> DataFrame:
    """The (unit, category) with the largest harm over a unit and day period, quadratic unless ``score`` says otherwise."""
    return H.hotspot_by_burden(scored_incidents(spark, tables_dir, unit, start, end), score)


# ---- requests ------------------------------------------------------------------------------


def request_briefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every stored brief request with its own scope, period, window and mode."""
    return RQ.request_briefs(scored_incidents(spark, tables_dir), read_brief_requests(spark, tables_dir))


def request_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control chart behind every valid request, stored with each request's harm distribution."""
    out = work_folder(spark, "request_dashboards", tables_dir)
    return RQ.request_dashboards(scored_incidents(spark, tables_dir), read_brief_requests(spark, tables_dir), out)


# ---- CSV exports ---------------------------------------------------------------------------


def _ingest_csv(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    out = work_folder(spark, "csv_ingest", tables_dir)
    return ingest_incident_lines(read_incident_csv(spark, tables_dir), out)


def scan_incidents_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw export lines into typed incidents (stored, with the quarantine beside them)."""
    return _ingest_csv(spark, tables_dir)[0]


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export data lines that cannot become incidents, with the reason."""
    return _ingest_csv(spark, tables_dir)[1]


def csv_folder_dashboard(spark: SparkSession, folder: str, out: str | None = None, w: int = 7, k: int = 2) -> DataFrame:
    """The executive dashboard straight from a folder of CSV export files, with the numbers of files and lines read.

    Each file's columns are bound by its own header. The accepted rows, the
    rejected lines with file and reason, and the dashboard's tables are stored
    under ``out``, by default the job's own folder; a rerun replaces them.
    """
    out = out or work_folder(spark, "csv_folder_dashboard", folder)
    lines = read_csv_lines(spark, folder)
    incidents, rejects = ingest_incident_lines(lines, out)
    rows = lambda df: H.scalar_of(df.agg(F.count(F.lit(1)).alias("n")), "n")
    brief = D.stored_dashboard(with_scores(incidents), out, w, k)
    return brief.select(
        H.scalar_of(lines.agg(F.count_distinct("file_name").alias("n")), "n").alias("files"),
        rows(incidents).alias("rows_loaded"),
        rows(rejects).alias("rows_rejected"),
        *brief.columns,
    )


# ---- streaming -----------------------------------------------------------------------------


def _stream(spark: SparkSession, job: str, tables_dir: str, run: Callable[[str, str], DataFrame]) -> DataFrame:
    """Run a stream over the incidents table; ``run`` takes the table and the folder for the stream's state.

    When a file that was read has changed or gone, the stream starts anew, as
    reports would be missed or count twice in the old state; files that are
    added are taken up where the stream stopped. The layout version keeps a
    checkpoint from being resumed by code that keeps different state.
    """
    incidents = table_path(tables_dir, "incidents")
    state = stream_state(spark, work_folder(spark, f"{job}-{ST.STATE_LAYOUT}", tables_dir), incidents)
    result = run(incidents, state)
    note_files(spark, state, incidents)  # files that came while the stream was starting
    return result


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the incident reports of ``tables_dir`` into a stored daily-totals table."""
    return _stream(spark, "stream_daily_totals", tables_dir, lambda incidents, state: ST.run_daily_totals_stream(spark, incidents, f"{state}/table", f"{state}/checkpoint"))


def stream_unit_daily_rpn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the incident reports into a stored per-unit daily linear-totals table."""
    return _stream(spark, "stream_unit_daily_rpn", tables_dir, lambda incidents, state: ST.run_unit_daily_stream(spark, incidents, f"{state}/table", f"{state}/checkpoint"))


def stream_control_status(spark: SparkSession, tables_dir: str, w: int = 7, k: int = 2) -> DataFrame:
    """Stream the reports, refreshing the whole-hospital verdict after each batch."""
    run = lambda incidents, state: ST.run_control_status_stream(spark, incidents, f"{state}/table", f"{state}/history", f"{state}/checkpoint", w, k)
    return _stream(spark, "stream_control_status", tables_dir, run)


def stream_hotspot_watch(spark: SparkSession, tables_dir: str, w: int = 7) -> DataFrame:
    """Stream the reports, refreshing the fastest-accelerating unit after each batch."""
    run = lambda incidents, state: ST.run_hotspot_watch_stream(spark, incidents, f"{state}/table", f"{state}/history", f"{state}/checkpoint", w)
    return _stream(spark, "stream_hotspot_watch", tables_dir, run)


# ---- data quality --------------------------------------------------------------------------


def deduplicated_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted totals with resubmitted copies counted once."""
    return Q.deduplicated_daily_totals(scored_incidents(spark, tables_dir))


def unit_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit names that differ only by case or edge spaces, with their report counts."""
    return Q.unit_name_variants(read_incidents(spark, tables_dir))


def category_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that differ only by case, no-break or edge spaces, with their report counts."""
    return Q.category_name_variants(read_incidents(spark, tables_dir))


def clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident once, names in one spelling and grades repaired; stored where every job can read it (``cleaned_tables``)."""
    return CL.clean_incidents(read_incidents(spark, tables_dir), work_folder(spark, "clean_incidents", tables_dir))


def cleaned_tables(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the newest output of ``clean_incidents``, to be given to other jobs as their ``tables_dir``."""
    return current_version(spark, work_folder(spark, "clean_incidents", tables_dir))


def reporting_lag_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each unit's reports arrive after the event."""
    return Q.reporting_lag_by_unit(read_incidents(spark, tables_dir))
