"""Reports on the incident log's defects, with values worked out by hand over a few made-up reports."""

import datetime as dt

import pytest

from harmpulse.functions.scoring import with_scores
from harmpulse.plans import quality
from harmpulse.sources.tables import INCIDENT_SCHEMA


@pytest.fixture(scope="module")
def incidents(spark):
    def report(number, day, lag, unit, category, grade):
        at = dt.datetime(2024, 1, day, 10)
        return number, at, at + dt.timedelta(days=lag), unit, category, grade, None

    rows = [
        report(1, 1, 0, "ICU", "Falls", "C"),
        report(1, 1, 0, "ICU", "Falls", "C"),  # sent twice
        report(2, 1, 1, "ICU", "falls", "A"),
        report(3, 2, 40, "icu ", "Falls ", "B"),
        report(4, 2, 2, "ICU", "Burns", None),
        report(5, 3, 31, "ICU", None, "I"),
        report(6, 3, -1, None, "Burns", "D"),
    ]
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_resubmissions_count_once(incidents):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    assert rows_of(quality.deduplicated_daily_totals(with_scores(incidents))) == [(days[0], 10, 2.0), (days[1], 4, 2.0), (days[2], 97, 6.5)]


def test_name_variants(incidents):
    assert rows_of(quality.unit_name_variants(incidents)) == [("icu", "ICU", 5), ("icu", "icu ", 1)]
    assert rows_of(quality.category_name_variants(incidents)) == [("falls", "Falls", 2), ("falls", "Falls ", 1), ("falls", "falls", 1)]


def test_reporting_lag(incidents):
    # Lags in ICU: 0, 0, 1, 2 and 31 days.
    assert rows_of(quality.reporting_lag_by_unit(incidents)) == [("ICU", 5, 1, 1, 31, 31), ("icu ", 1, 1, 40, 40, 40)]
