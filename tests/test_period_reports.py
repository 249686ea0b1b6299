"""Monthly, yearly and phase reports over a few made-up reports, against values worked out by hand or by trying all splits."""

import datetime as dt
import random
import statistics
from fractions import Fraction
from itertools import combinations

import pytest

from harmpulse.functions.scoring import with_scores
from harmpulse.plans.periods import level_shifts, monthly_board_report, phase_starts, unit_benchmark
from harmpulse.sources.tables import INCIDENT_SCHEMA


def reports(spark, rows):
    """Scored reports from (date, unit, category, grade)."""
    at = lambda day: dt.datetime.combine(dt.date.fromisoformat(day), dt.time(12))
    return with_scores(spark.createDataFrame([(i, at(d), at(d), u, c, g, None) for i, (d, u, c, g) in enumerate(rows)], INCIDENT_SCHEMA))


def test_a_change_is_split_into_more_reports_and_worse_ones(spark):
    rows = [("2024-01-05", "ICU", "Falls", "B"), ("2024-01-31", "ICU", "Burns", "B"), ("2024-02-01", "ICU", "Falls", "H")]
    rows += [("2024-02-02", "ICU", "Burns", "A"), ("2024-02-03", "ICU", None, "I"), ("2024-02-04", None, "Burns", "?"), ("2024-04-01", "ICU", "Burns", "C")]
    found = {(str(r["month"])[:7], r["scope"]): tuple(r)[3:] for r in monthly_board_report(reports(spark, rows)).collect()}
    assert len(found) == 8
    assert found["2024-01", "Single Unit"] == (2, 0, 8, None, None, None, None)
    # Three reports instead of two, at 4 each, explain 4 of the change.
    assert found["2024-02", "Single Unit"] == found["2024-02", "Whole Hospital"] == (3, 2, 146, 138, 4.0, 134.0, "Falls")
    assert found["2024-03", "Single Unit"] == (0, 0, 0, -146, -146.0, 0.0, "N/A")
    assert found["2024-04", "Single Unit"] == (1, 0, 9, 9, 9.0, 0.0, "Burns")


def test_units_are_compared_by_their_mix(spark):
    rows = [("2024-03-01", "A", "x", "A"), ("2024-03-01", "B", "x", "C"), ("2024-03-01", "B", "y", "I"), ("2024-03-01", "B", "y", "?"), ("2025-01-01", "A", "y", "I")]
    once = {(r["year"], r["unit"]): r for r in unit_benchmark(reports(spark, rows)).collect()}
    assert tuple(once[2024, "A"])[2:] == (1, 1, 5.0, 0.2, -4.0, -1.0, "WITHIN TOLERANCE")  # x: mean 5, variance 16
    assert tuple(once[2024, "B"])[2:] == (2, 90, 86.0, 90 / 86, 4.0, 1.0, "WITHIN TOLERANCE")
    assert once[2025, "A"]["z_score"] is None
    twice = {(r["year"], r["unit"]): r["ratio"] for r in unit_benchmark(reports(spark, rows * 2)).collect()}
    assert twice == {key: r["ratio"] for key, r in once.items()}


@pytest.mark.parametrize("seed", range(60))
def test_phases_equal_the_best_of_all_splits(seed):
    rng = random.Random(seed)
    n, shortest, cost = rng.randint(1, 13), rng.randint(1, 4), rng.randint(0, 3)
    scores = [rng.choice((0, 1, 2, 9)) for _ in range(n)]
    mean_change = Fraction(sum(abs(b - a) for a, b in zip(scores, scores[1:])), max(n - 1, 1))

    def total(starts):
        parts = [scores[i:j] for i, j in zip(starts, [*starts[1:], n])]
        return sum(abs(x - Fraction(statistics.median(map(Fraction, part)))) for part in parts for x in part) + cost * mean_change * len(parts)

    splits = [[0, *rest] for k in range(n) for rest in combinations(range(1, n), k)]
    allowed = [s for s in splits if len(s) == 1 or min(j - i for i, j in zip(s, [*s[1:], n])) >= shortest]
    assert phase_starts(scores, shortest, cost) == min(allowed, key=lambda s: (total(s), len(s), s))


def test_a_lasting_rise_starts_a_phase_and_a_short_surge_does_not(spark):
    week = lambda i: dt.date(2024, 1, 7) + dt.timedelta(weeks=i)
    scores = [10, 12] * 10 + [90, 90] + [12, 10] * 9 + [50, 52] * 10
    rows = [("ICU", week(i), s) for i, s in enumerate(scores)] + [("New", week(0), 7)]
    found = level_shifts(spark.createDataFrame(rows, "unit string, week_end date, score long")).orderBy("unit", "start_week").collect()
    assert [tuple(r)[:6] for r in found] == [
        ("ICU", week(0), week(39), 40, 12.0, None), ("ICU", week(40), week(59), 20, 51.0, 39.0), ("New", week(0), week(0), 1, 7.0, None),
    ]
    assert found[1]["mean_val"] == 51.0 and abs(found[1]["ucl"] - 51 - 2 * (20 / 19) ** 0.5) < 1e-12
    assert found[2]["std_val"] is None and found[2]["ucl"] is None


def test_reports_on_an_empty_log_are_empty(spark):
    none = reports(spark, [("2024-01-01", "A", "x", "A")]).where("false")
    assert monthly_board_report(none).count() == unit_benchmark(none).count() == 0
