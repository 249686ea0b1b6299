"""Day-by-unit and unit-by-week harm matrices.

The long form (one row per cell) is the primary output: it scales with the
data and needs no column list on the driver. Dense grids are built by
exploding a calendar sequence per unit between scalar bounds, then a left
join of the sums onto that grid, so there is no cross join. The sums are
materialized once because the bounds, the unit list and the join all read them,
and each exploded grid is shuffled on the join keys right away, so its
partitions are sized on the grid and not on the short unit list it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.operators.aggregates import materialize, score_sum
from harmpulse.operators.hotspots import span_of


def week_ending(day: str | Column) -> Column:
    """The first Sunday on or after ``day`` (Monday-to-Sunday weeks labelled by the Sunday)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.next_day(F.date_sub(d, 1), "SUN")


def daily_unit_pivot(scored: DataFrame, score: str = "weighted_score") -> DataFrame:
    """Long-form day x unit totals over the days with unit rows, missing cells 0."""
    rows = scored.where(F.col("unit").isNotNull())
    sums = materialize(rows.groupBy("day", "unit").agg(score_sum(score).alias(score)))
    days = sums.select("day").distinct()
    first, last = span_of(sums)
    grid = (
        sums.select("unit").distinct()
        .select("unit", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day"))
        .repartition("day", "unit")
        .join(days, "day", "left_semi")
    )
    return grid.join(sums, ["day", "unit"], "left").select(
        "day", "unit", F.coalesce(F.col(score), F.lit(0)).cast("bigint").alias(score)
    )


def weekly_sums(scored: DataFrame, score: str = "weighted_score") -> DataFrame:
    """Per unit and week (labelled by its Sunday) the total ``score`` of the weeks that have rows."""
    rows = scored.where(F.col("unit").isNotNull()).withColumn("week_end", week_ending("day"))
    return rows.groupBy("unit", "week_end").agg(score_sum(score).alias("score"))


def fill_weeks(sums: DataFrame) -> DataFrame:
    """Every unit x every Sunday between the first and last week of ``sums``; missing weeks 0."""
    first, last = span_of(sums, "week_end")
    grid = (
        sums.select("unit")
        .distinct()
        .select("unit", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
        .repartition("unit", "week_end")
    )
    return grid.join(sums, ["unit", "week_end"], "left").select(
        "unit", "week_end", F.coalesce(F.col("score"), F.lit(0)).cast("bigint").alias("score")
    )


def weekly_resample(scored: DataFrame, score: str = "weighted_score") -> DataFrame:
    """Per unit and week (labelled by its Sunday) the total ``score``; empty weeks inside the span are 0."""
    return fill_weeks(materialize(weekly_sums(scored, score)))


def weekly_matrix(weekly: DataFrame, weeks: list) -> DataFrame:
    """Wide unit x week matrix, one column per week ('yyyy-MM-dd' of its Sunday).

    ``weeks`` is the explicit column list (a calendar span, not data values),
    so Spark needs no extra job to discover the pivot values.
    """
    keyed = weekly.withColumn("week", F.date_format("week_end", "yyyy-MM-dd"))
    labels = [w.isoformat() if hasattr(w, "isoformat") else str(w) for w in weeks]
    wide = keyed.groupBy("unit").pivot("week", labels).agg(F.sum("score"))
    return wide.select("unit", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in labels])
