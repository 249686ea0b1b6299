"""Replay the hospital's verdict for every past reporting day.

Two dates order the reports: the day an incident occurred and the day its
report arrived. A verdict shown on some evening knew only the reports received
by then, and every late report has since changed the total of its day and with
it the baseline of all verdicts.

The reports are summed once per pair of these dates. What a reporting day adds
to the number of days, to their totals and to the sum of their squares follows
from the few days that its reports touch, so running sums over the reporting
days give each evening's baseline, and no series is computed again. All tables
are bounded by the calendar, whatever the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.functions.classify import STATUS_NO_DATA, tolerance_status
from harmpulse.operators.aggregates import materialize, score_sum
from harmpulse.operators.control import deviation_of_sums, squared, z_score

REPLAY_COLUMNS = [
    "report_day", "latest_date", "weighted_score", "z_score", "status",
    "settled_score", "settled_z_score", "settled_status", "changed",
]


def arrivals(scored: DataFrame) -> DataFrame:
    """Weight and number of valid grades that each reporting day adds to each day of occurrence."""
    return (
        scored.withColumn("report_day", F.to_date("reported_at"))
        .where(F.col("day").isNotNull() & F.col("report_day").isNotNull())
        .groupBy("day", "report_day")
        .agg(score_sum("weighted_score").alias("added"), F.count("raw_level").alias("grades"))
    )


def _so_far(*order: Column | str, by: list[str] = ()):
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def _judged(score: Column, n: Column, total: Column, squares: Column) -> Column:
    return z_score(score, F.try_divide(total, n), deviation_of_sums(n, total, squares))


def _ungraded_tail(days: DataFrame) -> DataFrame:
    """How many known days lie after the latest day with a valid grade, as changes per reporting day.

    A day joins this tail with its first report and leaves it with the first
    valid grade of its own or of any later day.
    """
    passed = days.select("opened", F.min("graded").over(_so_far(F.desc("day"))).alias("passed"))
    steps = F.array(F.struct(F.col("opened").alias("report_day"), F.lit(1).alias("by")), F.struct(F.col("passed").alias("report_day"), F.lit(-1).alias("by")))
    waits = passed.where(F.col("passed").isNull() | (F.col("opened") < F.col("passed")))
    return waits.select(F.inline(steps)).where(F.col("report_day").isNotNull()).groupBy("report_day").agg(F.sum("by").alias("tail"))


def verdict_replay(scored: DataFrame, w: int = 7, k: int = 2) -> DataFrame:
    """One row per reporting day: the verdict shown that evening, and the one all reports give for the same day.

    A day is judged once it has a valid grade and 2w earlier days have reports.
    Evenings without such a day read 'NO DATA' with z 0 and nulls elsewhere.
    Copies count; reports without one of the two dates are left out.
    """
    changes = materialize(arrivals(scored))
    in_turn = Window.partitionBy("day").orderBy("report_day")
    steps = changes.select(
        "*",
        F.sum("added").over(_so_far("report_day", by=["day"])).alias("total"),
        F.row_number().over(in_turn).alias("step"),
        F.lead("report_day").over(in_turn).alias("until"),
    )
    days = changes.groupBy("day").agg(
        F.min("report_day").alias("opened"), F.min(F.when(F.col("grades") > 0, F.col("report_day"))).alias("graded"), F.sum("added").alias("total")
    )

    news = steps.groupBy("report_day").agg(
        F.count_if(F.col("step") == 1).alias("days"),
        F.sum("added").alias("total"),
        F.sum(squared("total") - squared(F.col("total") - F.col("added"))).alias("squares"),
        F.max(F.when(F.col("grades") > 0, F.col("day"))).alias("graded_day"),
    )
    evening = _so_far("report_day")
    known = news.join(_ungraded_tail(days), "report_day", "left").select(
        "report_day",
        F.max("graded_day").over(evening).alias("graded_day"),
        (F.sum("days").over(evening) - F.coalesce(F.sum("tail").over(evening), F.lit(0))).alias("rows_to_graded"),
        *(F.sum(c).over(evening).alias(f"known_{c}") for c in ("days", "total", "squares")),
    )
    judged = known.withColumn("latest_date", F.when(F.col("rows_to_graded") > 2 * w, F.col("graded_day")))

    # Each evening meets the one step of its latest day that was current then.
    current = steps.select(F.col("day").alias("latest_date"), F.col("report_day").alias("since"), "until", F.col("total").alias("weighted_score"))
    is_current = (F.col("since") <= F.col("report_day")) & (F.col("until").isNull() | (F.col("report_day") < F.col("until")))
    shown = judged.join(current.withColumnRenamed("latest_date", "_day"), (F.col("latest_date") == F.col("_day")) & is_current, "left").drop("_day")

    settled = days.select(
        F.col("day").alias("latest_date"),
        F.col("total").alias("settled_score"),
        F.count(F.lit(1)).over(_so_far("day")).alias("all_days"),
        F.sum("total").over(_so_far("day")).alias("all_total"),
        F.sum(squared("total")).over(_so_far("day")).alias("all_squares"),
    )
    no_data = F.col("latest_date").isNull()
    z = _judged(F.col("weighted_score"), F.col("known_days"), F.col("known_total"), F.col("known_squares"))
    settled_z = _judged(F.col("settled_score"), F.col("all_days"), F.col("all_total"), F.col("all_squares"))
    return (
        shown.join(settled, "latest_date", "left")
        .withColumns({"z_score": F.when(no_data, F.lit(0.0)).otherwise(z), "settled_z_score": settled_z})
        .withColumns(
            {
                "status": F.when(no_data, F.lit(STATUS_NO_DATA)).otherwise(tolerance_status("z_score", k)),
                "settled_status": F.when(~no_data, tolerance_status("settled_z_score", k)),
            }
        )
        .withColumn("changed", F.col("settled_status") != F.col("status"))
        .select(*REPLAY_COLUMNS)
    )
