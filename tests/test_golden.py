"""Hand-worked values on a 22-row fixture with a missing day, a week boundary, an empty week,
a final spike and a unit too young for kinetics (window w = 3)."""

import datetime as dt

import pytest

from harmpulse.functions.scoring import with_scores
from harmpulse.operators import aggregates as A
from harmpulse.operators import hotspots as H
from harmpulse.operators import matrix as M
from harmpulse.plans import dashboard as D
from harmpulse.plans import median as MD
from harmpulse.plans import raw as R

ROWS = [
    ("2024-01-01", "ER", "Medication", "B"), ("2024-01-01", "ICU", "Fall", "A"),
    ("2024-01-02", "ER", "Fall", "A"), ("2024-01-02", "ICU", "Medication", "B"),
    ("2024-01-03", "ER", "Medication", "C"), ("2024-01-03", "ICU", "Fall", "A"),
    ("2024-01-05", "ER", "Fall", "A"), ("2024-01-05", "ICU", "Medication", "C"),
    ("2024-01-06", "ER", "Medication", "B"), ("2024-01-06", "ICU", "Fall", "B"),
    ("2024-01-07", "ER", "Fall", "A"), ("2024-01-07", "ICU", "Medication", "C"),
    ("2024-01-08", "ER", "Medication", "B"), ("2024-01-08", "ICU", "Fall", "D"),
    ("2024-01-09", "ER", "Fall", "C"), ("2024-01-09", "ICU", "Medication", "C"),
    ("2024-01-22", "ER", "Medication", "B"), ("2024-01-22", "ICU", "Fall", "F"),
    ("2024-01-23", "ER", "Fall", "A"), ("2024-01-23", "ICU", "Medication", "I"),
    ("2024-01-23", "ICU", "Fall", "E"), ("2024-01-23", "Ward", "Infection", "C"),
]


def incidents(spark, rows):
    data = [(i + 1, dt.datetime.fromisoformat(d), u, c, g) for i, (d, u, c, g) in enumerate(rows)]
    df = spark.createDataFrame(data, "incident_id bigint, occurred_at timestamp_ntz, unit string, category string, harm_level string")
    return with_scores(df)


@pytest.fixture(scope="module")
def scored(spark):
    return incidents(spark, ROWS)


def by_day(rows):
    return {r.day.isoformat(): r for r in rows}


def test_mean_pipeline(scored):
    series = by_day(D.control_series(scored, 3).collect())
    expected = {
        "2024-01-01": (5, 1.5, 5.0, None, None),
        "2024-01-05": (10, 2.0, 9.333333, 1.444444, None),
        "2024-01-08": (20, 3.0, 16.0, 2.222222, 0.259259),
        "2024-01-09": (18, 3.0, 26.0, 5.555556, 1.555556),
        "2024-01-22": (40, 4.0, 58.0, 15.111111, 4.555556),
        "2024-01-23": (116, 4.5, 78.0, 20.666667, 6.148148),
    }
    assert len(series) == 10
    for day, (ws, lvl, smooth, vel, acc) in expected.items():
        r = series[day]
        assert r.weighted_score == ws and r.raw_level == pytest.approx(lvl)
        assert r.smooth == pytest.approx(smooth, abs=1e-6)
        assert (r.velocity is None) if vel is None else r.velocity == pytest.approx(vel, abs=1e-6)
        assert (r.acceleration is None) if acc is None else r.acceleration == pytest.approx(acc, abs=1e-6)
    last = series["2024-01-23"]
    assert last.mean_val == pytest.approx(24.2) and last.std_val == pytest.approx(33.891330, abs=1e-6)


@pytest.mark.parametrize("k, status, ucl", [(1, "OUTSIDE TOLERANCE", 58.091330), (2, "OUTSIDE TOLERANCE", 91.982659), (3, "MARGINAL VARIANCE", 125.873989)])
def test_verdict_per_tolerance(scored, k, status, ucl):
    brief = D.executive_dashboard(scored, 3, k).first()
    assert brief.status == status and brief.ucl == pytest.approx(ucl, abs=1e-6)
    assert brief.z_score == pytest.approx(2.708657, abs=1e-6)
    assert brief.momentum == "Increasing" and brief.mean_harm_label == "Moderate Harm"
    assert (brief.hotspot_unit, brief.hotspot_category) == ("ICU", "Medication")


def test_scoped_to_one_unit_and_short_series(spark, scored):
    er = D.executive_dashboard(scored.where("unit = 'ER'"), 3, 2).first()
    assert er.status == "WITHIN TOLERANCE" and er.z_score == pytest.approx(-0.907909, abs=1e-6)
    short = D.executive_dashboard(scored, 7, 2).first()
    assert (short.status, short.z_score, short.confidence, short.momentum) == ("NO DATA", 0.0, "N/A", "N/A")


def test_median_pipeline_and_rollup(scored):
    panel = {(r.unit, r.day.isoformat()): r for r in MD.unit_kinetics(scored, 3).collect()}
    assert set(panel) == {("ER", "2024-01-22"), ("ER", "2024-01-23"), ("ICU", "2024-01-22"), ("ICU", "2024-01-23")}
    assert panel[("ICU", "2024-01-23")].acceleration == pytest.approx(0.222222, abs=1e-6)
    assert panel[("ER", "2024-01-23")].acceleration == pytest.approx(-0.111111, abs=1e-6)
    hot = MD.hotspot_brief(MD.unit_kinetics(scored, 3)).first()
    assert hot.unit == "ICU" and hot.tier.startswith("GAINING MOMENTUM")
    roll = by_day(A.kinetics_rollup(MD.unit_kinetics(scored, 3)).collect())
    assert (roll["2024-01-23"].total_rpn, roll["2024-01-23"].rpn_smooth) == (15, 8.0)
    assert roll["2024-01-23"].acceleration == pytest.approx(1 / 18)


def test_raw_pipeline(scored):
    g = by_day(R.global_raw_kinetics(scored, 3).collect())["2024-01-23"]
    assert (g.total_rpn, g.velocity, g.acceleration) == (18, pytest.approx(4.0), pytest.approx(1.111111, abs=1e-6))
    drill = R.priority_drilldown(scored, 3).first()
    assert (drill.hotspot_unit, drill.hotspot_total_rpn, drill.primary_driver) == ("ICU", 14, "Medication")
    assert drill.hotspot_acceleration == pytest.approx(1.0)
    diag = {r.unit: r for r in R.unit_diagnosis(scored, 3).collect()}
    assert diag["ICU"].tier == "CRITICAL ACCELERATION" and diag["ER"].tier == "STABLE"
    assert diag["ER"].primary_driver == "Fall" and diag["ER"].velocity == pytest.approx(-0.333333, abs=1e-6)


def test_totals_and_weekly_matrix(scored):
    totals = {(r.unit, r.category): (r.quadratic_total, r.linear_total) for r in A.unit_category_totals(scored).collect()}
    assert totals[("ICU", "Medication")] == (112, 20) and totals[("Ward", "Infection")] == (9, 3)
    weekly = {(r.unit, r.week_end.isoformat()): r.score for r in M.weekly_resample(scored).collect()}
    assert weekly[("ER", "2024-01-07")] == 20 and weekly[("ICU", "2024-01-28")] == 142
    assert weekly[("Ward", "2024-01-21")] == 0 and len(weekly) == 12


def test_missing_day_only_invalid_grades_and_null_category(spark):
    odd = ROWS + [("2024-01-24", "ER", "Fall", "Z"), ("2024-01-24", "ER", "Fall", "a"), ("2024-01-24", "ER", "Fall", None),
                  ("2024-01-23", "ER", None, "C")]
    scored = incidents(spark, odd)
    daily = by_day(A.daily_totals(scored).collect())
    assert daily["2024-01-24"].weighted_score == 0 and daily["2024-01-24"].raw_level is None
    assert D.strategic_status(D.control_series(scored, 3), 2).first().latest_date == dt.date(2024, 1, 23)
    cube_days = {(r.unit, r.day.isoformat()): r.total_rpn for r in A.unit_daily_from_cube(A.unit_category_daily_rpn(scored)).collect()}
    unit_days = {(r.unit, r.day.isoformat()): r.total_rpn for r in A.unit_daily_rpn(scored).collect()}
    assert unit_days[("ER", "2024-01-23")] == cube_days[("ER", "2024-01-23")] + 3


def test_constant_series_has_null_z_and_flat_momentum(spark):
    rows = [(f"2024-03-0{d}", "ER", "Fall", "C") for d in range(1, 8)]
    brief = D.executive_dashboard(incidents(spark, rows), 1, 2).first()
    assert brief.std_val == 0 and brief.z_score is None
    assert brief.status == "WITHIN TOLERANCE" and brief.momentum == "Flat"


def test_ties_go_to_the_ascending_key(spark):
    rows = [("2024-01-01", "ICU", "Fall", "B"), ("2024-01-01", "ER", "Fall", "B")]
    hot = H.hotspot_by_burden(incidents(spark, rows)).first()
    assert (hot.unit, hot.category) == ("ER", "Fall")


def test_week_label_crosses_the_year(spark):
    weekly = M.weekly_resample(incidents(spark, [("2024-12-30", "ER", "Fall", "A")])).first()
    assert weekly.week_end == dt.date(2025, 1, 5)
