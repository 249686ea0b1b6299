"""Charts and briefs of one unit and period equal the same jobs over a table that holds only those reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harmpulse import jobs
from tests.support import data_dir, normalized

UNIT, START, END = "Emergency Dept", dt.date(2024, 3, 1), dt.date(2025, 9, 30)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("view"))
    day = F.to_date("occurred_at")
    rows = spark.read.parquet(data_dir("sf0.001") + "/incidents.parquet")
    rows.where((F.col("unit") == UNIT) & day.between(START, END)).write.parquet(folder + "/incidents.parquet")
    return folder


@pytest.mark.parametrize("options", [{}, {"score": "raw_level"}])
@pytest.mark.parametrize("name", ["control_series", "category_distribution", "weekly_resample", "weekly_matrix", "hotspot_by_burden"])
def test_view_equals_job_on_kept_reports(spark, kept, name, options):
    if options and name in ("control_series", "category_distribution"):
        pytest.skip("has both scores already")
    job = getattr(jobs, name)
    view = job(spark, data_dir("sf0.001"), unit=UNIT, start=START, end=END, **options)
    expected = job(spark, kept, **options)
    assert view.columns == expected.columns
    assert normalized(view.collect()) == normalized(expected.collect()) != []


def test_trend_briefs_of_both_scopes(spark, kept):
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2025, 9, 30, 23, 59, 59, 999999)
    own = jobs.trend_brief(spark, data_dir("sf0.001"), start, end, 3, UNIT).collect()
    assert normalized(own) == normalized(jobs.trend_brief(spark, kept, start, end, 3).collect()) != []
    hospital = jobs.anomaly_brief(spark, data_dir("sf0.001"), None, start, end, 3)
    assert normalized(hospital.select(own[0].__fields__).collect()) == normalized(jobs.trend_brief(spark, data_dir("sf0.001"), start, end, 3).collect())
    daily = jobs.kinetics_rollup(spark, kept, 3).agg(F.avg("acceleration"), F.stddev("acceleration")).first()
    band = jobs.anomaly_brief(spark, kept, None, start, end, 3).first()
    assert (band.accel_mean, band.accel_std) == pytest.approx(tuple(daily))
