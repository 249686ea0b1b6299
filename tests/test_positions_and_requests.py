"""Global positions across many partitions, and the rules of stored brief requests."""

import datetime as dt
import re

from pyspark.sql import functions as F

from harmpulse import jobs
from harmpulse.functions.scoring import with_scores
from harmpulse.operators.positions import with_position
from harmpulse.plans.requests import _hotspots, request_briefs
from tests.support import data_dir


def test_positions_are_consecutive_across_partitions(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 37).cast("string").alias("unit"), (F.col("id") * 7919 % 5000).alias("n")
    ).repartition(11, F.rand(seed=5))
    got = [(r.unit, r.n, r.position) for r in with_position(rows, ["unit", "n"]).collect()]
    assert sorted(p for _, _, p in got) == list(range(1, 5001))
    ordered = sorted(got, key=lambda t: (t[0], t[1]))
    assert [p for _, _, p in ordered] == list(range(1, 5001))


def test_request_rules(spark):
    scored = with_scores(spark.read.parquet(data_dir("sf0.001") + "/incidents.parquet"))
    day = dt.date
    # Made-up requests: repeats, an inverted period, one bound, an unknown unit and invalid settings.
    requests = spark.createDataFrame(
        [
            (1, None, day(2024, 1, 1), day(2025, 6, 30), 7, "Standard (2σ)"),
            (2, None, day(2024, 1, 1), day(2025, 6, 30), 7, "Standard (2σ)"),
            (3, "Emergency Dept", day(2025, 6, 30), day(2024, 1, 1), 7, "Standard (2σ)"),
            (4, "Emergency Dept", None, day(2025, 6, 30), 3, "Critical Only (3σ)"),
            (5, "No Such Unit", None, None, 7, "Standard (2σ)"),
            (6, None, None, None, 0, "Standard (2σ)"),
            (7, None, None, None, 7, "standard (2σ)"),
            (8, None, None, None, None, "Standard (2σ)"),
        ],
        "request_id bigint, unit string, period_start date, period_end date, kinetic_window int, tolerance_mode string",
    ).withColumn("requested_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    out = {r.request_id: r for r in request_briefs(scored, requests).collect()}
    assert {k: v for k, v in out[1].asDict().items() if k != "request_id"} == {
        k: v for k, v in out[2].asDict().items() if k != "request_id"
    }
    assert out[3].status == "NO DATA" and out[3].hotspot_unit == "N/A" and out[3].z_score == 0.0
    assert out[4].hotspot_unit in ("Emergency Dept", "N/A") and out[4].confidence in ("99.7%", "N/A")
    assert out[5].status == "NO DATA" and out[5].momentum == "N/A"
    for rid in (6, 7, 8):
        r = out[rid]
        assert r.status == "INVALID REQUEST"
        assert all(v is None for k, v in r.asDict().items() if k not in ("request_id", "status"))


def test_every_request_gets_one_row(spark):
    tables = data_dir("odd")
    out = jobs.request_briefs(spark, tables)
    ids = spark.read.parquet(tables + "/brief_requests.parquet").select("request_id")
    assert out.count() == ids.count() == out.select("request_id").distinct().count()


def test_hotspots_keep_one_number_per_period_instead_of_sorting_all_totals(spark):
    # Made-up reports: three pairs of names share the largest total, so the first by name is the hotspot.
    day = dt.date(2024, 1, 1)
    pairs = [("B", "x", 5), ("A", "y", 5), ("A", "x", 4), ("A", "z", 5)]
    cube = spark.createDataFrame([(u, c, day, n, 1) for u, c, n in pairs], "unit string, category string, day date, ws bigint, reports bigint")
    asked = spark.createDataFrame([("all", None, day, day), ("one", "B", day, day)], "period_key string, scope_unit string, lo date, hi date")
    found = _hotspots(asked, cube)
    assert {tuple(r) for r in found.collect()} == {("all", "A", "y", 5), ("one", "B", "x", 5)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"\bHashAggregate\(keys=\[period_key\S*\], functions=\[partial_max\(total", plan)
