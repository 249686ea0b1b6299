"""Random small report sets: the Spark pipelines equal sums and differences written out over row positions."""

import datetime as dt
import statistics

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from harmpulse.functions.scoring import HARM_GRADES, with_scores
from harmpulse.plans import dashboard as D
from harmpulse.plans import median as MD
from harmpulse.plans import raw as R

GRADES = [*HARM_GRADES, "a", " B", "Z", "", None]
UNITS = ["ICU", "ER", "Ward", "ward", None]
CATEGORIES = ["Fall", "Medication", None]

reports = st.lists(
    st.tuples(st.integers(0, 45), st.sampled_from(UNITS), st.sampled_from(CATEGORIES), st.sampled_from(GRADES)),
    min_size=1,
    max_size=120,
)


def spark_rows(spark, rows):
    start = dt.datetime(2024, 1, 1)
    data = [(i, start + dt.timedelta(days=d, hours=i % 24), u, c, g) for i, (d, u, c, g) in enumerate(rows)]
    schema = "incident_id bigint, occurred_at timestamp_ntz, unit string, category string, harm_level string"
    return with_scores(spark.createDataFrame(data, schema))


def totals(rows, value, key):
    """Sum of ``value(grade level)`` per key, in key order; keys of None are left out."""
    out = {}
    for row in rows:
        if (k := key(row)) is not None:
            level = HARM_GRADES.get(row[3])
            out[k] = out.get(k, 0) + (value(level) if level else 0)
    return dict(sorted(out.items()))


def change(values, w):
    """Per row, the change since the row w places earlier, divided by w; None where there is none."""
    return [None if i < w or values[i] is None or values[i - w] is None else (values[i] - values[i - w]) / w for i in range(len(values))]


def close(a, b):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return b is not None and not (isinstance(b, float) and np.isnan(b)) and abs(a - b) < 1e-6 * max(1.0, abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports, w=st.sampled_from([1, 2, 3, 4, 7]))
def test_control_series(spark, rows, w):
    weights = totals(rows, lambda level: level * level, lambda r: r[0])
    values = [*weights.values()]
    smooth = []
    for i in range(len(values)):
        # An even window reaches one row further back than ahead.
        frame = values[max(0, i - w // 2) : i + (w - 1) // 2 + 1]
        smooth.append(sum(frame) / len(frame))
    velocity = change(smooth, w)
    acceleration = change(velocity, w)
    deviation = statistics.stdev(values) if len(values) > 1 else None
    got = {(r.day - dt.date(2024, 1, 1)).days: r for r in D.control_series(spark_rows(spark, rows), w).collect()}
    assert sorted(got) == [*weights]
    for i, day in enumerate(weights):
        r = got[day]
        levels = [HARM_GRADES[g] for d, _, _, g in rows if d == day and g in HARM_GRADES]
        assert r.weighted_score == values[i] and close(r.std_val, deviation)
        assert close(r.raw_level, sum(levels) / len(levels) if levels else None)
        assert close(r.smooth, smooth[i]) and close(r.velocity, velocity[i]) and close(r.acceleration, acceleration[i])


def unit_series(rows, key):
    """Per unit, its days and daily level totals."""
    series = {}
    for (unit, day), total in totals(rows, lambda level: level, key).items():
        days, values = series.setdefault(unit, ([], []))
        days.append(day)
        values.append(total)
    return series


def accelerations(panel):
    return {(r.unit, (r.day - dt.date(2024, 1, 1)).days): r.acceleration for r in panel.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports, w=st.sampled_from([1, 2, 3]))
def test_unit_panels(spark, rows, w):
    scored = spark_rows(spark, rows)
    expected = {}
    for unit, (days, values) in unit_series(rows, lambda r: (r[1], r[0]) if r[1] else None).items():
        medians = [statistics.median(values[i + 1 - w : i + 1]) if i + 1 >= w else None for i in range(len(values))]
        expected |= {(unit, d): a for d, a in zip(days, change(change(medians, w), w)) if a is not None}
    got = accelerations(MD.unit_kinetics(scored, w))
    assert got.keys() == expected.keys() and all(close(got[k], expected[k]) for k in got)

    expected = {}
    for unit, (days, values) in unit_series(rows, lambda r: (r[1], r[0]) if r[1] and r[2] else None).items():
        expected |= {(unit, d): a for d, a in zip(days, change(change(values, w), w))}
    got = accelerations(R.unit_raw_kinetics(scored, w))
    assert got.keys() == expected.keys() and all(close(got[k], expected[k]) for k in got)
