"""Physical plans: no Python evaluation, filters and pruning at the scan, keyed windows partitioned."""

import pytest

from harmpulse import jobs
from tests.support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["executive_dashboard", "unit_control_series", "unit_kinetics", "request_briefs", "priority_drilldown",
     "unit_diagnosis", "weekly_resample", "trend_brief", "anomaly_brief", "scan_incidents_csv"],
)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_period_filter_reaches_the_scan_and_narrative_is_pruned(spark):
    import datetime as dt

    from harmpulse.functions.scoring import with_scores
    from harmpulse.operators.aggregates import harm_cube
    from harmpulse.operators.filters import filter_period_days, filter_scope
    from harmpulse.sources.tables import read_incidents

    rows = filter_scope(filter_period_days(read_incidents(spark, data_dir("sf0.001")), dt.date(2025, 1, 1), dt.date(2025, 12, 31)), "ICU")
    feeding_the_brief = harm_cube(with_scores(rows))
    text = plan(feeding_the_brief)
    pushed = text[text.index("PushedFilters: ["):]
    assert pushed.startswith("PushedFilters: [IsNotNull(occurred_at), IsNotNull(unit), GreaterThanOrEqual(occurred_at")
    assert "narrative" not in text


def test_unit_windows_are_hash_partitioned_by_unit(spark):
    text = plan(jobs.unit_control_series(spark, data_dir("sf0.001")))
    assert "hashpartitioning(unit" in text
    assert "SinglePartition" not in text


def test_exploded_grids_are_shuffled_after_the_explode(spark):
    from harmpulse.functions.scoring import with_scores
    from harmpulse.operators import matrix as M
    from harmpulse.sources.tables import read_incidents

    scored = with_scores(read_incidents(spark, data_dir("sf0.001")))
    lines = plan(M.fill_weeks(M.weekly_sums(scored))).split("\n")
    generate = max(i for i, line in enumerate(lines) if "Generate explode" in line)
    # Plans print parents above children: the shuffle right above the explode sizes the grid.
    above = [line for line in lines[:generate] if "Exchange" in line]
    assert above and ("hashpartitioning" in above[-1] or "rangepartitioning" in above[-1])


def test_reports_are_summed_once_not_copied_per_grouping(spark):
    from harmpulse.functions.scoring import with_scores
    from harmpulse.operators import aggregates as A
    from harmpulse.sources.tables import read_incidents

    cube = A.harm_cube(with_scores(read_incidents(spark, data_dir("sf0.001"))))
    for part in (A.daily_totals_of(cube, ["unit"]), A.pair_totals_of(cube), A.sums_by(cube, ["category"])):
        assert "Expand" not in plan(part)
