"""Reports over long periods: months for the board, a fair yearly comparison of units, and lasting changes of level.

Each scans the reports once, into sums per period, unit and category. What
follows works on these sums, whose number depends on the calendar and the names.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.functions.classify import tolerance_status
from harmpulse.operators.aggregates import materialize, score_sum
from harmpulse.operators.hotspots import NOT_AVAILABLE, span_of
from harmpulse.plans.median import HOSPITAL_SCOPE, UNIT_SCOPE
from harmpulse.plans.surges import SENTINEL_LEVEL

#: Decimal places of the reported shares of a change.
SHOWN_DECIMALS = 6
#: The fewest weeks of a stable phase, and what each phase costs, in mean changes from one week to the next.
PHASE_WEEKS, PHASE_COST = 13, 6

PHASE_SCHEMA = (
    "unit string, start_week date, end_week date, weeks long, median_score double, shift double, mean_val double, std_val double, ucl double"
)


def _shown(value: Column) -> Column:
    return F.round(value, SHOWN_DECIMALS)


def monthly_board_report(scored: DataFrame) -> DataFrame:
    """Harm per month of the hospital and of every unit, and why it changed since the month before.

    ``volume_effect`` is what the change in the number of reports would have
    done at the previous month's harm per report; ``severity_effect`` is the
    rest. ``main_riser`` is the category whose harm rose most. Months without
    reports have zeros, and the first month has no changes.
    """
    measures = {"reports": "raw_level", "sentinel_reports": "raw_level", "weighted_score": "weighted_score"}
    cube = materialize(
        scored.groupBy(F.trunc("day", "month").alias("month"), "unit", "category").agg(
            F.count("raw_level").alias("reports"),
            F.count_if(F.col("raw_level") >= SENTINEL_LEVEL).alias("sentinel_reports"),
            score_sum("weighted_score").alias("weighted_score"),
        )
    )
    scopes = F.array(*(F.struct(F.lit(scope).alias("scope"), unit.alias("unit")) for scope, unit in ((HOSPITAL_SCOPE, F.lit(None).cast("string")), (UNIT_SCOPE, F.col("unit")))))
    seen = cube.select("month", "category", *measures, F.explode(scopes).alias("in")).where((F.col("in.scope") == HOSPITAL_SCOPE) | F.col("in.unit").isNotNull())
    sums = seen.groupBy("in.scope", "in.unit", "category", "month").agg(*(F.sum(c).alias(c) for c in measures))
    # A category can only rise in a month that has reports of it, so the months without any need no rows here.
    by_category = Window.partitionBy("scope", "unit", "category").orderBy("month")
    follows = F.lag("month").over(by_category) == F.add_months("month", -1)
    rise = F.col("weighted_score") - F.when(follows, F.lag("weighted_score").over(by_category)).otherwise(0)
    rising = sums.withColumn("rise", rise)
    months = F.explode(F.sequence(*span_of(cube, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    empty = sums.select("scope", "unit").distinct().select("scope", "unit", months, *(F.lit(0).cast("bigint").alias(c) for c in measures))
    rose = F.when((F.col("rise") > 0) & F.col("category").isNotNull(), F.struct((-F.col("rise")).alias("r"), F.col("category").alias("c")))
    series = (
        rising.unionByName(empty, allowMissingColumns=True)
        .groupBy("scope", "unit", "month")
        .agg(*(F.sum(c).alias(c) for c in measures), F.min(rose)["c"].alias("riser"))
    )
    before = Window.partitionBy("scope", "unit").orderBy("month")
    last_reports, last_score = F.lag("reports").over(before), F.lag("weighted_score").over(before)
    change = F.col("weighted_score") - last_score
    volume = F.when(last_reports == 0, change.cast("double")).otherwise((F.col("reports") - last_reports) * F.try_divide(last_score, last_reports))
    return series.withColumns({"change": change, "volume": volume}).select(
        "month", "scope", "unit", *measures, "change",
        _shown(F.col("volume")).alias("volume_effect"),
        _shown(F.col("change") - F.col("volume")).alias("severity_effect"),
        F.when(F.col("change").isNotNull(), F.coalesce("riser", F.lit(NOT_AVAILABLE))).alias("main_riser"),
    )


def unit_benchmark(scored: DataFrame) -> DataFrame:
    """Each unit's harm per year beside what its mix of categories explains.

    ``expected`` gives every report the mean weight of its category in that
    year, over all units. The z-score measures the excess in standard deviations
    of such a mix, and ``status`` judges it by two of them. Reports without a
    valid grade, a unit or a category are left out.
    """
    weight = F.col("weighted_score").cast("bigint")
    sums = (
        scored.where(F.col("weighted_score").isNotNull() & F.col("unit").isNotNull() & F.col("category").isNotNull())
        .groupBy(F.year("day").alias("year"), "unit", "category")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum(weight).alias("observed"), F.sum(weight * weight).alias("squares"))
    )
    everywhere = Window.partitionBy("year", "category")
    n, total, squares = (F.sum(c).over(everywhere).cast("decimal(19,0)") for c in ("reports", "observed", "squares"))
    # In whole numbers, so that a category whose reports all weigh the same has a variance of exactly 0.
    spread = (n * squares - total * total).cast("double") / (n.cast("double") * n.cast("double"))
    rows = sums.withColumns({"mean": total.cast("double") / n.cast("double"), "variance": spread})
    units = rows.groupBy("year", "unit").agg(
        F.sum("reports").alias("reports"),
        F.sum("observed").alias("observed"),
        F.sum(F.col("reports") * F.col("mean")).alias("expected"),
        F.sum(F.col("reports") * F.col("variance")).alias("variance"),
    )
    excess = F.col("observed") - F.col("expected")
    z = _shown(excess / F.sqrt(F.when(F.col("variance") > 0, F.col("variance"))))
    return units.select(
        "year", "unit", "reports", "observed", "expected",
        (F.col("observed") / F.col("expected")).alias("ratio"),
        _shown(excess).alias("excess"),
        z.alias("z_score"),
        tolerance_status(z, 2).alias("status"),
    )


def phase_starts(scores: list[int], shortest: int = PHASE_WEEKS, cost: int = PHASE_COST) -> list[int]:
    """Where the stable phases of a series start.

    Of all splits into phases of at least ``shortest`` values, the one with the
    smallest sum of distances from each phase's median, plus ``cost`` mean
    changes per phase. Ties go to fewer phases, then to the earlier second
    phase, and so on. Everything is counted in whole numbers, multiplied by the
    number of changes. The work grows with the square of the series' length.
    """
    n = len(scores)
    if n < 2 * shortest:
        return [0]
    per_phase = cost * sum(abs(b - a) for a, b in zip(scores, scores[1:]))
    best: list[tuple[int, int, int] | None] = [None] * n + [(0, 0, n)]  # from each place on: total, phases, next start
    for start in range(n - shortest, -1, -1):
        ordered, misfit, found = [], 0, []
        for end, score in enumerate(scores[start:], start + 1):
            if ordered:  # one more value adds its distance from the range of medians so far
                low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
                misfit += max(low - score, score - high, 0)
            ordered.insert(bisect_left(ordered, score), score)
            if end - start >= shortest and best[end]:
                found.append((misfit * (n - 1) + per_phase + best[end][0], best[end][1] + 1, end))
        best[start] = min(found)
    starts, place = [], 0
    while place < n:
        starts.append(place)
        place = best[place][2]
    return starts


def _phases(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week_end", ignore_index=True)
    starts = phase_starts(series["score"].tolist())
    phase = series.index.isin(starts).cumsum()
    found = series.groupby(phase).agg(
        unit=("unit", "first"), start_week=("week_end", "first"), end_week=("week_end", "last"), weeks=("score", "size"),
        median_score=("score", "median"), mean_val=("score", "mean"), std_val=("score", "std"),
    )
    found["shift"] = found["median_score"].diff()
    found["ucl"] = found["mean_val"] + 2 * found["std_val"]
    return found[[field.split()[0] for field in PHASE_SCHEMA.split(", ")]]


def level_shifts(weekly: DataFrame) -> DataFrame:
    """The stable phases of every unit's weekly harm, each with its own control limit.

    ``weekly`` has one row per unit and week, as ``weekly_resample`` gives it. A
    task holds the weeks of one unit at a time, never its reports.
    """
    return weekly.groupBy("unit").applyInPandas(_phases, PHASE_SCHEMA)
