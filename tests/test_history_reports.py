"""Replayed verdicts, surges and warnings over a few made-up reports, with values worked out by hand or evening by evening."""

import datetime as dt

from harmpulse.functions.scoring import with_scores
from harmpulse.plans.dashboard import control_series, strategic_status
from harmpulse.plans.replay import verdict_replay
from harmpulse.plans.surges import early_warning_backtest, surge_register
from harmpulse.sources.tables import INCIDENT_SCHEMA
from pyspark.sql import functions as F


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def reports(spark, rows):
    """Scored reports from (day, reporting day, unit, category, grade)."""
    at = lambda n: dt.datetime.combine(day(n), dt.time(12))
    return with_scores(spark.createDataFrame([(i, at(d), at(r), u, c, g, None) for i, (d, r, u, c, g) in enumerate(rows)], INCIDENT_SCHEMA))


def test_every_evening_equals_the_verdict_on_the_reports_known_then(spark):
    rows = [
        (0, 0, "A", "x", "B"), (1, 1, "A", "x", "C"), (2, 2, None, "x", None),  # a day without a valid grade
        (3, 3, "A", None, "D"), (4, 4, "A", "x", "?"), (5, 5, "B", "x", "?"),
        (5, 7, "B", "x", "H"), (4, 8, "B", "x", "A"),  # graded only by late reports
        (0, 9, "A", "x", "I"), (0, 9, "A", "x", "I"), (9, 9, "A", "x", "E"), (6, 9, "A", "x", "B"), (12, 11, "A", "x", "I"),
    ]
    scored = reports(spark, rows)
    found = {r["report_day"]: r for r in verdict_replay(scored, w=1, k=1).collect()}
    assert set(found) == {day(r) for _, r, *_ in rows}
    for evening, row in found.items():
        shown = strategic_status(control_series(scored.where(F.to_date("reported_at") <= F.lit(evening)), 1, 1), 1).first()
        assert [row[c] for c in ("latest_date", "weighted_score", "status")] == [shown[c] for c in ("latest_date", "weighted_score", "status")]
        assert abs(row["z_score"] - shown["z_score"]) < 1e-9
        if shown["latest_date"] is None:
            assert row["changed"] is None and row["settled_score"] is None and row["settled_status"] is None
            continue
        settled = strategic_status(control_series(scored.where(F.col("day") <= F.lit(shown["latest_date"])), 1, 1), 1).first()
        assert settled["latest_date"] == row["latest_date"]
        assert (row["settled_score"], row["settled_status"]) == (settled["weighted_score"], settled["status"])
        assert abs(row["settled_z_score"] - settled["z_score"]) < 1e-9
        assert row["changed"] == (settled["status"] != shown["status"])
    assert any(r["changed"] for r in found.values())


# With w = 1 the daily totals 1, 1, 2, 4, 4, 3, 5 accelerate by -, -, 1, 1, -2, -1, 3. Days 5 and 6 have no reports.
SURGING = [(0, "A"), (1, "A"), (2, "B"), (3, "D"), (4, "D"), (7, "C"), (8, "E")]


def test_surges_are_the_longest_runs_of_accelerating_days(spark):
    rows = [(d, d, "ICU", "Falls", g) for d, g in SURGING] + [(3, 9, "ICU", "Burns", None), (3, 3, None, "Burns", "I")]
    rows += [(d, d, "Young", "Falls", "B") for d in (0, 1)]  # too young to have an acceleration
    assert [tuple(r) for r in surge_register(reports(spark, rows), w=1).orderBy("start_day").collect()] == [
        ("ICU", day(2), day(3), 2, 6, day(2), 1.0, "CRITICAL ACCELERATION", False, "Falls", 0),
        ("ICU", day(8), day(8), 1, 5, day(8), 3.0, "CRITICAL ACCELERATION", True, "Falls", 0),
    ]


def test_a_surge_without_named_categories_has_no_driver(spark):
    rows = [(d, d, "ICU", None, g) for d, g in zip(range(4), "AACI")]
    found = surge_register(reports(spark, rows), w=1).collect()
    assert [(r["primary_driver"], r["sentinel_reports"], r["panel_days"]) for r in found] == [("N/A", 1, 2)]


def test_warnings_are_judged_by_the_days_after_them(spark):
    # The panel starts on day 2. Day 8 is a sentinel event; days 2 to 7 lie within six days before it, day 8 does not count for itself.
    rows = [(d, d, "ICU", "Falls", g) for d, g in [*SURGING[:6], (8, "H"), (9, "A"), (30, "A")]]
    found = {r["tier"]: r for r in early_warning_backtest(reports(spark, rows), w=1, horizon=5).collect()}
    # Accelerations of days 2, 3, 4, 7, 8, 9: 1, 1, -2, -1, 6, -12; day 2 is six days before the event.
    critical, stable = found["CRITICAL ACCELERATION"], found["STABLE"]
    assert (critical["panel_days"], critical["followed_days"]) == (3, 1)
    assert (stable["panel_days"], stable["followed_days"]) == (3, 2)
    assert critical["base_rate"] == stable["base_rate"] == 0.5
    assert abs(critical["lift"] - 2 / 3) < 1e-12


def test_reports_on_an_empty_log_are_empty(spark):
    none = reports(spark, [(0, 0, "A", "x", "A")]).where("false")
    for report in (verdict_replay, surge_register, early_warning_backtest):
        assert report(none).count() == 0
