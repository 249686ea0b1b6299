"""Latest rows and hotspot picks.

Picks are arg-max aggregates (``min_by`` over a struct ordering), so they run
as partial aggregates on every partition and merge a handful of candidates at
the end instead of sorting whole tables. Ties always go to the ascending key,
and accelerations are compared after rounding (see ``classify.DECIMALS``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.functions.classify import rounded

NOT_AVAILABLE = "N/A"


def scalar_of(df: DataFrame, column: str | Column) -> Column:
    """Scalar subquery of a one-row aggregate: computed once and inlined as a value."""
    return df.select(column).scalar()


def span_of(df: DataFrame, day: str = "day") -> tuple[Column, Column]:
    """First and last ``day`` of ``df`` from one scalar subquery (one job for both bounds)."""
    bounds = scalar_of(df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")), F.struct("lo", "hi"))
    return bounds["lo"], bounds["hi"]


def latest_day(df: DataFrame, day: str = "day") -> Column:
    """The greatest day of ``df``, as a scalar."""
    return scalar_of(df.agg(F.max(day)), F.col(f"max({day})"))


def latest_snapshot(panel: DataFrame, day: str = "day") -> DataFrame:
    """Rows on the panel's latest day (units without a row that day are absent)."""
    return panel.where(F.col(day) == latest_day(panel, day))


def top_by_acceleration(rows: DataFrame, fields: list[str], by: list[str] = ()) -> DataFrame:
    """Per ``by`` group, the row with the largest rounded acceleration, ties by ascending unit.

    Returns the group keys and a struct column ``pick`` with ``fields``.
    """
    order = F.struct((-rounded("acceleration")).alias("a"), F.col("unit").alias("u"))
    return rows.groupBy(*by).agg(F.min_by(F.struct(*fields), order).alias("pick"))


def hotspot_by_acceleration(panel: DataFrame) -> DataFrame:
    """One row (unit, latest_date, acceleration) for the fastest-accelerating unit on the panel's latest day."""
    snap = latest_snapshot(panel)
    pick = top_by_acceleration(snap, ["unit", "day", "acceleration"])
    return pick.where(F.col("pick").isNotNull()).select(
        F.col("pick.unit").alias("unit"), F.col("pick.day").alias("latest_date"), F.col("pick.acceleration").alias("acceleration")
    )


def hotspot_by_raw_acceleration(raw_panel: DataFrame) -> DataFrame:
    """As hotspot_by_acceleration on a raw panel whose latest day is taken before warm-up rows are dropped."""
    snap = latest_snapshot(raw_panel).where(F.col("acceleration").isNotNull())
    pick = top_by_acceleration(snap, ["unit", "day", "acceleration", "total_rpn"])
    return pick.where(F.col("pick").isNotNull()).select(
        F.col("pick.unit").alias("unit"),
        F.col("pick.day").alias("latest_date"),
        F.col("pick.acceleration").alias("acceleration"),
        F.col("pick.total_rpn").alias("total_rpn"),
    )


def burden_pick(totals: DataFrame, total: str, by: list[str] = ()) -> DataFrame:
    """Per ``by`` group, the (unit, category) with the largest ``total``; ties by unit then category.

    Without ``by`` the result is always one row, with 'N/A' names when there is no pair.
    """
    order = F.struct((-F.col(total)).alias("t"), F.col("unit").alias("u"), F.col("category").alias("c"))
    picked = totals.groupBy(*by).agg(
        F.min_by(F.struct(F.col("unit"), F.col("category"), F.col(total).alias("total")), order).alias("pick")
    )
    return picked.select(
        *by,
        F.coalesce(F.col("pick.unit"), F.lit(NOT_AVAILABLE)).alias("unit" if not by else "hotspot_unit"),
        F.coalesce(F.col("pick.category"), F.lit(NOT_AVAILABLE)).alias("category" if not by else "hotspot_category"),
        F.col("pick.total").alias("total"),
    )


def hotspot_by_burden(scored: DataFrame, score: str = "weighted_score") -> DataFrame:
    """One row: the (unit, category) with the largest total ``score`` over the rows given."""
    pairs = (
        scored.where(F.col("unit").isNotNull() & F.col("category").isNotNull())
        .groupBy("unit", "category")
        .agg(F.coalesce(F.sum(score), F.lit(0)).cast("bigint").alias("total"))
    )
    return burden_pick(pairs, "total")


def latest_category_breakdown(cube: DataFrame, data_date: Column) -> DataFrame:
    """The cube's rows on ``data_date`` (the data's latest day)."""
    return cube.where(F.col("day") == data_date)


def top_category(breakdown: DataFrame) -> DataFrame:
    """Per unit the category of its largest rpn, as ``driver``; ties by name."""
    return breakdown.groupBy("unit").agg(F.min_by("category", F.struct((-F.col("rpn")).alias("r"), F.col("category").alias("c"))).alias("driver"))


def primary_driver(units: DataFrame, breakdown: DataFrame) -> DataFrame:
    """``units`` with the category of each unit's largest rpn in ``breakdown``; 'N/A' when it has none.

    ``units`` holds one row per unit to report; its other columns are kept.
    """
    return units.join(top_category(breakdown), "unit", "left").select(
        *units.columns, F.coalesce(F.col("driver"), F.lit(NOT_AVAILABLE)).alias("primary_driver")
    )


def last_row(series: DataFrame, fields: list[str], by: list[str] = (), day: str = "day") -> DataFrame:
    """Per ``by`` group, the struct ``last`` of ``fields`` on its greatest day."""
    return series.groupBy(*by).agg(F.max_by(F.struct(*fields), F.col(day)).alias("last"))


def rows_of_series(panel: DataFrame, by: list[str] = ("unit",)) -> Column:
    """Number of rows of each series, attached to every row."""
    return F.count(F.lit(1)).over(Window.partitionBy(*by))
