"""Classifier and label expressions at their thresholds."""

import pytest
from pyspark.sql import functions as F

from harmpulse.functions import classify as C
from harmpulse.functions.formatting import fixed_decimals, rounded_level
from harmpulse.functions.scoring import harm_label, score_linear, score_quadratic
from harmpulse.operators.control import acceleration_band, is_anomaly


def values(spark, col, data, kind="double"):
    df = spark.createDataFrame([(v,) for v in data], f"x {kind}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_tolerance_status_is_strict_and_one_sided(spark):
    got = values(spark, lambda x: C.tolerance_status(x, 2), [-5.0, 1.4, 2.0, 2.01, None])
    assert got == ["WITHIN TOLERANCE", "WITHIN TOLERANCE", "MARGINAL VARIANCE", "OUTSIDE TOLERANCE", "WITHIN TOLERANCE"]
    assert values(spark, lambda x: C.tolerance_status(x, 3), [2.1])[0] == "WITHIN TOLERANCE"


def test_confidence_and_modes(spark):
    assert values(spark, C.confidence_label, [1, 2, 3, 4, None], "int") == ["68%", "95%", "99.7%", "95%", "95%"]
    modes = ["Zero Tolerance (1σ)", "Standard (2σ)", "Critical Only (3σ)", "standard (2σ)", "Standard (2 sigma)", "", None]
    assert values(spark, C.sigma_from_mode, modes, "string") == [1, 2, 3, None, None, None, None]


def test_momentum_dead_band(spark):
    data = [-0.02, -0.01, 0.01, 0.02, None]
    assert values(spark, C.momentum_label, data) == ["Decreasing", "Flat", "Flat", "Increasing", "N/A"]
    assert values(spark, C.momentum_context, data) == ["Risk momentum is cooling"] * 3 + ["Risk momentum is rising", "N/A"]


def test_tiers_headlines_and_trajectory(spark):
    tiers = values(spark, C.acceleration_tier, [0.0, 0.4, 0.41])
    assert [t.split(" – ")[0] for t in tiers] == ["STABLE / DECELERATING", "GAINING MOMENTUM", "CRITICAL ACCELERATION"]
    heads = values(spark, lambda x: C.tier_headline(C.acceleration_tier(x)), [0.5])
    assert heads == ["CRITICAL ACCELERATION "]
    assert values(spark, C.trajectory_direction, [1e-12, 0.5]) == ["↓", "↑"]


def test_scores_match_exact_grades_only(spark):
    grades = ["A", "I", "a", " B", "C ", "B2", "", "N/A", None]
    assert values(spark, score_linear, grades, "string") == [1, 9, None, None, None, None, None, None, None]
    assert values(spark, score_quadratic, ["C", "I", "Z"], "string") == [9, 81, None]
    assert values(spark, harm_label, [8, None, 10], "int") == ["Death / Sentinel Event", "Unknown", "Unknown"]


def test_half_even_rounding_and_fixed_decimals(spark):
    assert values(spark, rounded_level, [2.5, 4.5, 3.5, None]) == [2, 4, 4, None]
    assert values(spark, lambda x: fixed_decimals(x, 2), [0.125, 2.675, -0.001, None]) == ["0.12", "2.67", "-0.00", None]


def test_anomaly_band_tests_only_the_upper_limit(spark):
    rise = spark.createDataFrame([(0.0,)] * 9 + [(5.0,)], "acceleration double")
    band = acceleration_band(rise).first()
    assert band.upper == pytest.approx(3.662278, abs=1e-6)
    assert rise.select(is_anomaly("acceleration", F.lit(band.upper)).alias("a")).where("a").count() == 1
    fall = spark.createDataFrame([(5.0,)] * 9 + [(0.0,)], "acceleration double")
    band = acceleration_band(fall).first()
    assert band.lower == pytest.approx(1.337722, abs=1e-6)
    assert fall.select(is_anomaly("acceleration", F.lit(band.upper)).alias("a")).where("a").count() == 0


def test_period_filters_ignore_the_session_time_zone(spark):
    import datetime as dt

    from harmpulse.operators.filters import filter_period_days, filter_period_timestamps

    # Made-up reports around the period bounds.
    rows = [(1, "2024-01-01 00:00:00"), (2, "2024-06-30 00:00:00"), (3, "2024-06-30 13:00:00"), (4, "2023-12-31 23:59:59")]
    df = spark.createDataFrame(rows, "incident_id bigint, occurred_at string").withColumn(
        "occurred_at", F.col("occurred_at").cast("timestamp_ntz")
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = filter_period_days(df, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
            stamps = filter_period_timestamps(df, dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 30))
            assert sorted(r.incident_id for r in days.collect()) == [1, 2, 3]
            assert sorted(r.incident_id for r in stamps.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
