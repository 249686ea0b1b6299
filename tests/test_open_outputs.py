"""Reports whose exact wording or shape is our own: checked against the tables they are built from."""

from harmpulse import jobs
from tests.support import data_dir


def test_narrative_agrees_with_the_briefs(spark):
    tables = data_dir("odd")
    story = {r.scope: r for r in jobs.action_narrative(spark, tables).collect()}
    briefs = {r.unit: r for r in jobs.unit_executive_briefs(spark, tables).collect()}
    hospital = jobs.executive_dashboard(spark, tables).first()
    assert set(story) == set(briefs) | {"Whole Hospital"}
    for scope, brief in [*briefs.items(), ("Whole Hospital", hospital)]:
        row = story[scope]
        assert row.title == f"{scope}: harm report"
        assert row.status == brief.status and row.latest_date == brief.latest_date
        assert row.recommendation.startswith(f"Status {brief.status} ")
        assert f"reports of {brief.hotspot_category} by {brief.hotspot_unit}." in row.recommendation


def test_weekly_matrix_round_trips_to_the_long_form(spark):
    tables = data_dir("sf0.001")
    wide = jobs.weekly_matrix(spark, tables)
    long = {(r.unit, r.week_end.isoformat()): r.score for r in jobs.weekly_resample(spark, tables).collect()}
    weeks = wide.columns[1:]
    assert weeks == sorted(weeks) and len(weeks) == len({w for _, w in long})
    cells = {}
    for r in wide.collect():
        for w in weeks:
            cells[(r.unit, w)] = r[w]
    assert cells == long
