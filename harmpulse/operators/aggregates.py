"""Grouped sums and means of harm scores.

Each aggregate drops rows whose own key columns are null and keeps every
other row, exact copies included. Sums of scores are 0 when every score in the
group is null (invalid grades still make the day exist). All of them are plain
``groupBy().agg()``, so Spark combines partially on the map side before the
shuffle and a hot unit never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def score_sum(col: str) -> Column:
    """Sum of a score, 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond) if keys else df


def daily_totals(scored: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per series and day: sum of quadratic weights and mean linear level."""
    by = list(by)
    return (
        _keyed(scored, by)
        .groupBy(*by, "day")
        .agg(score_sum("weighted_score").alias("weighted_score"), F.avg("raw_level").alias("raw_level"))
    )


def daily_linear(scored: DataFrame, by: list[str] = (), name: str = "total_rpn") -> DataFrame:
    """Per series and day: sum of linear levels."""
    by = list(by)
    return _keyed(scored, by).groupBy(*by, "day").agg(score_sum("raw_level").alias(name))


def global_daily_rpn(scored: DataFrame) -> DataFrame:
    """Whole-hospital daily linear totals, null units and categories included."""
    return daily_linear(scored, [])


def unit_daily_rpn(scored: DataFrame) -> DataFrame:
    """Per unit and day linear totals (null units left out)."""
    return daily_linear(scored, ["unit"]).select("day", "unit", "total_rpn")


def unit_category_daily_rpn(scored: DataFrame) -> DataFrame:
    """The daily cube: per day, unit and category, linear totals."""
    return (
        _keyed(scored, ["unit", "category"])
        .groupBy("day", "unit", "category")
        .agg(score_sum("raw_level").alias("rpn"))
    )


def unit_daily_from_cube(cube: DataFrame) -> DataFrame:
    """The cube summed over categories: the unit series of the raw pipeline."""
    return cube.groupBy("day", "unit").agg(F.sum("rpn").cast("bigint").alias("total_rpn"))


def unit_category_totals(scored: DataFrame) -> DataFrame:
    """Period totals per unit and category with both scores."""
    return (
        _keyed(scored, ["unit", "category"])
        .groupBy("unit", "category")
        .agg(score_sum("weighted_score").alias("quadratic_total"), score_sum("raw_level").alias("linear_total"))
    )


def category_distribution(scored: DataFrame) -> DataFrame:
    """Period totals per category with both scores (null units count)."""
    return (
        _keyed(scored, ["category"])
        .groupBy("category")
        .agg(score_sum("weighted_score").alias("quadratic_total"), score_sum("raw_level").alias("linear_total"))
    )


def kinetics_rollup(panel: DataFrame) -> DataFrame:
    """Roll-up of a warmed-up unit panel per day: summed totals and medians, mean acceleration."""
    return panel.groupBy("day").agg(
        F.sum("total_rpn").cast("bigint").alias("total_rpn"),
        F.sum("rpn_smooth").alias("rpn_smooth"),
        F.avg("acceleration").alias("acceleration"),
    )


def date_bounds(scored: DataFrame) -> DataFrame:
    """One row: first and last calendar day of occurrence."""
    return scored.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def distinct_units(scored: DataFrame) -> DataFrame:
    """Distinct non-null units, compared exactly as stored."""
    return _keyed(scored, ["unit"]).select("unit").distinct()


def one_row_per_incident(incidents: DataFrame, columns: list[str]) -> DataFrame:
    """``incident_id`` and the named columns, one row per id.

    Copies of a report are equal. Should rows of one id differ, the smallest is
    taken, compared column by column in the order given, so every run and every
    shorter list of the same columns takes the same one.
    """
    return incidents.groupBy("incident_id").agg(F.min(F.struct(*columns)).alias("_row")).select("incident_id", "_row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there.

    Used for an aggregate that several branches of one report read: without
    it, each branch rescans the reports, because column pruning makes the
    branches' aggregates differ and Spark cannot reuse one shuffle for all.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from harmpulse.sources.tables import work_folder

        spark.sparkContext.setCheckpointDir(work_folder(spark, "checkpoints", "session"))
    return df.checkpoint(eager=True)


def harm_cube(scored: DataFrame) -> DataFrame:
    """Weight sum, level sum, level count and report count per day, unit and category, null keys kept.

    All other sums of a report follow from these rows (``sums_by``), so it
    scans its reports once and stores this table, which is as long as the
    calendar times the pairs of names.
    """
    return scored.groupBy("day", "unit", "category").agg(
        score_sum("weighted_score").alias("weighted_score"),
        score_sum("raw_level").alias("level_sum"),
        F.count("raw_level").alias("level_count"),
        F.count(F.lit(1)).alias("reports"),
    )


def sums_by(cube: DataFrame, keys: list[str]) -> DataFrame:
    """The measures of ``harm_cube`` summed per ``keys``; null keys stay as their own groups."""
    return cube.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("weighted_score", "level_sum", "level_count", "reports")))


def mean_level() -> Column:
    """Mean linear level of a summed row; null when it has no valid grade."""
    return F.col("level_sum") / F.when(F.col("level_count") > 0, F.col("level_count"))


def daily_totals_of(cube: DataFrame, by: list[str] = ()) -> DataFrame:
    """``daily_totals`` from the cube."""
    return _keyed(sums_by(cube, [*by, "day"]), list(by)).select(*by, "day", "weighted_score", mean_level().alias("raw_level"))


def pair_totals_of(cube: DataFrame, score: str = "weighted_score", by: list[str] = ()) -> DataFrame:
    """Total ``score`` of every (unit, category) with both names, within each ``by`` series."""
    keys = list(dict.fromkeys([*by, "unit", "category"]))
    return _keyed(sums_by(cube, keys), ["unit", "category"]).select(*keys, F.col(score).alias("total"))
