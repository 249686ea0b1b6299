"""Laws the reports must obey on the given tables."""

from pyspark.sql import functions as F

from harmpulse.functions.scoring import with_scores
from harmpulse.operators import aggregates as A
from harmpulse.operators import matrix as M
from harmpulse.plans import dashboard as D
from harmpulse.plans import median as MD
from harmpulse.plans import raw as R
from harmpulse.sources.tables import read_incidents
from tests.support import data_dir, normalized


def scored(spark, copy="odd"):
    return with_scores(read_incidents(spark, data_dir(copy)))


def test_results_ignore_row_order_and_partitioning(spark):
    base = scored(spark)
    shuffled = base.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    for build in (lambda s: D.control_series(s, 7, 2, ["unit"]), lambda s: MD.unit_kinetics(s, 7),
                  lambda s: D.executive_dashboard(s, 7, 2)):
        assert normalized(build(base).collect()) == normalized(build(shuffled).collect())


def test_keyed_run_equals_filtered_runs(spark):
    base = scored(spark, "sf0.001")
    keyed = D.control_series(base, 7, 2, ["unit"])
    units = [r.unit for r in keyed.select("unit").distinct().orderBy("unit").limit(4).collect()]
    for unit in units:
        alone = D.control_series(base.where(F.col("unit") == unit), 7, 2)
        mine = keyed.where(F.col("unit") == unit).drop("unit")
        assert normalized(mine.collect()) == normalized(alone.collect())


def test_totals_add_up(spark):
    base = scored(spark)
    with_unit = base.where(F.col("unit").isNotNull())
    weights = with_unit.agg(F.sum("weighted_score")).first()[0]
    assert M.weekly_resample(base).agg(F.sum("score")).first()[0] == weights
    assert M.daily_unit_pivot(base).agg(F.sum("weighted_score")).first()[0] == weights
    keyed = base.where(F.col("category").isNotNull() & F.col("unit").isNotNull())
    assert A.category_distribution(keyed).agg(F.sum("quadratic_total")).first()[0] == A.daily_totals(keyed).agg(
        F.sum("weighted_score")
    ).first()[0]


def test_linear_raw_series_has_zero_acceleration(spark):
    # Day i of February carries i reports of grade A, so the daily linear total grows by one per row.
    rows = [(d * 100 + n, f"2024-02-{d:02d} 00:00:00", "ER", "Fall", "A") for d in range(1, 10) for n in range(d)]
    df = spark.createDataFrame(
        rows, "incident_id bigint, occurred_at string, unit string, category string, harm_level string"
    ).withColumn("occurred_at", F.col("occurred_at").cast("timestamp_ntz"))
    accel = R.global_raw_kinetics(with_scores(df), 2).where("acceleration IS NOT NULL").collect()
    assert len(accel) == 5 and all(abs(r.acceleration) < 1e-12 for r in accel)
