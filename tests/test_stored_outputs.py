"""Jobs that store tables: the stored outputs equal the standalone jobs, and reruns replace them."""

import pytest
from pyspark.sql import functions as F

from harmpulse import jobs
from harmpulse.sources.tables import current_version, read_incidents, replace_table, work_folder
from tests.support import data_dir, normalized


def test_dashboard_side_tables_equal_their_jobs(spark):
    tables = data_dir("odd")
    brief = jobs.executive_dashboard(spark, tables).collect()
    assert len(brief) == 1
    out = work_folder(spark, "executive_dashboard", tables)
    stored = spark.read.parquet(current_version(spark, f"{out}/control_series"))
    days = stored.count()
    assert normalized(stored.collect()) == normalized(jobs.control_series(spark, tables).collect())
    weights = spark.read.parquet(current_version(spark, f"{out}/category_weights"))
    expected = jobs.category_distribution(spark, tables).select("category", "quadratic_total")
    assert normalized(weights.collect()) == normalized(expected.collect())
    weekly = spark.read.parquet(current_version(spark, f"{out}/weekly_matrix"))
    assert normalized(weekly.collect()) == normalized(jobs.weekly_resample(spark, tables).collect())
    again = jobs.executive_dashboard(spark, tables).collect()
    assert normalized(again) == normalized(brief)
    assert spark.read.parquet(current_version(spark, f"{out}/control_series")).count() == days


def test_hotspot_export_is_replaced_not_appended(spark):
    tables = data_dir("sf0.001")
    first = jobs.batch_hotspot_export(spark, tables).collect()
    second = jobs.batch_hotspot_export(spark, tables).collect()
    assert len(first) == len(second) > 0
    assert normalized(first) == normalized(jobs.hotspot_series(spark, tables).join(
        jobs.batch_hotspot_export(spark, tables).select("unit", "day", "hotspot_acceleration", "tier"), ["unit", "day"]
    ).select("unit", "day", "total_rpn", "rpn_smooth", "velocity", "acceleration", "hotspot_acceleration", "tier").collect())


def test_scored_table_is_replaced(spark):
    tables = data_dir("sf0.001")
    held = jobs.load_scored_incidents(spark, tables)
    n = read_incidents(spark, tables).count()
    assert jobs.load_scored_incidents(spark, tables).count() == n
    assert held.count() == n  # a result of the earlier run stays readable


def test_a_failed_write_leaves_the_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("stopped on purpose"))).cast("bigint").alias("id")), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 3
    assert replace_table(spark.range(5), path).count() == 5
    assert spark.read.parquet(current_version(spark, path)).count() == 5


def test_empty_tables_and_empty_names_survive_partitioning(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), (None, 2), ("ICU", 3)], "unit string, n int")
    assert normalized(replace_table(rows, str(tmp_path / "a"), ["unit"]).collect()) == normalized(rows.collect())
    assert replace_table(rows.where("false"), str(tmp_path / "b"), ["unit"]).collect() == []


def test_a_foreign_folder_is_never_replaced(spark):
    import os
    import tempfile

    foreign = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up file standing for someone else's data.
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("not ours")
    with pytest.raises(ValueError):
        replace_table(spark.range(3), foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    assert replace_table(spark.range(3), ours).count() == 3
    assert replace_table(spark.range(5), ours).count() == 5
