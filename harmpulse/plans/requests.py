"""Answer every stored brief request with its own scope, period, window and tolerance mode.

The reports are summed once per unit, category and day. Each scope (a unit, or
the whole hospital) then gets one row with its history: running totals by row
number, and how many rows there are up to each calendar day. Any period's
totals, mean, deviation and centred trends are differences of running totals at
a few places, so a request costs a handful of look-ups, however long its period
and whatever its window.

The burden hotspot compares the histories of all (unit, category) pairs of the
scope at the period's two ends. For the whole hospital the pairs are split into
buckets. A period's largest total is found first, as a number, so that tasks keep
one number per period and never sort every period's totals of every pair. The
names are then looked up for the pairs that reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.functions.classify import (
    STATUS_INVALID,
    STATUS_NO_DATA,
    confidence_label,
    momentum_label,
    sigma_from_mode,
    tolerance_status,
)
from harmpulse.operators.aggregates import materialize, score_sum
from harmpulse.operators.control import deviation_of_sums, squared, z_score
from harmpulse.operators.hotspots import NOT_AVAILABLE, burden_pick, span_of
from harmpulse.sources.tables import replace_table

OUTPUT_COLUMNS = [
    "request_id", "latest_date", "weighted_score", "z_score", "status", "confidence",
    "acceleration", "momentum", "hotspot_unit", "hotspot_category",
]
# Parts into which the hospital's (unit, category) pairs are split when periods are compared with them.
PAIR_BUCKETS = 128


def _requests(requests: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Requests with k, validity and the effective day bounds of their period."""
    return requests.select(
        "request_id",
        F.col("unit").alias("scope_unit"),
        F.col("kinetic_window").cast("bigint").alias("w"),
        sigma_from_mode("tolerance_mode").alias("k"),
        F.coalesce(F.col("period_start"), first_day).alias("lo"),
        F.coalesce(F.col("period_end"), last_day).alias("hi"),
    ).withColumn("valid", F.coalesce((F.col("w") >= 1) & F.col("k").isNotNull(), F.lit(False)))


def _histories(days: DataFrame, keys: list[str], running: dict[str, Column]) -> DataFrame:
    """One row per series: ``first`` day, ``rows`` with the ``running`` aggregates so far, and ``until``.

    ``until`` has the number of rows up to each calendar day from ``first`` to
    the series' last day. Both arrays are as long as the data's calendar at most.
    """
    order = Window.partitionBy(*keys).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = days.where(F.col("day").isNotNull()).withColumn("n", F.row_number().over(order)).select(
        *keys,
        "n",
        "day",
        F.coalesce(F.datediff(F.lead("day").over(order), "day"), F.lit(1)).alias("lasts"),
        *(total.over(so_far).alias(name) for name, total in running.items()),
    )
    rows = F.sort_array(F.collect_list(F.struct("n", "day", "lasts", *running))).alias("rows")
    return numbered.groupBy(*keys).agg(F.min("day").alias("first"), rows).withColumn(
        "until", F.flatten(F.transform("rows", lambda r: F.array_repeat(r["n"], r["lasts"])))
    )


def _rows_until(day: Column) -> Column:
    """How many rows a history has up to and with a calendar day, which may lie outside its span."""
    at = F.datediff(day, F.col("first"))
    return F.when(at < 0, F.lit(0)).otherwise(F.get("until", F.least(at, F.size("until") - 1)))


def _total_at(n: Column, name: str) -> Column:
    """A running total of a history after its first ``n`` rows."""
    return F.coalesce(F.get("rows", (n - 1).cast("int"))[name], F.lit(0))


def _total_between(before: Column, last: Column, name: str) -> Column:
    """What a history's rows ``before`` + 1 to ``last`` add to a running total."""
    return _total_at(last, name) - _total_at(before, name)


def _placed(reqs: DataFrame, unit_days: DataFrame) -> DataFrame:
    """The requests with the history of their scope and the rows of it that their period keeps.

    These are the ``n`` rows after the first ``before`` ones, up to row ``end``.
    Requests on a unit without reports are left out.
    """
    running = {
        "total": F.sum("ws"),
        "squares": F.sum(squared("ws")),
        "complete": F.max(F.when(F.col("levels") > 0, F.col("n"))),
    }
    hospital = unit_days.groupBy("day").agg(F.sum("ws").alias("ws"), F.sum("levels").alias("levels"))
    hospital = _histories(hospital.withColumn("scope", F.lit(True)), ["scope"], running)
    units = _histories(unit_days.where(F.col("unit").isNotNull()), ["unit"], running)
    # The hospital's history is a single row, as long as the calendar.
    series = (
        reqs.where(F.col("scope_unit").isNull())
        .join(F.broadcast(hospital), F.col("scope_unit").isNull() == F.col("scope"), "left")
        .drop("scope")
        .unionByName(reqs.join(units, F.col("scope_unit") == F.col("unit")).drop("unit"))
    )
    return series.select(
        "request_id", "w", "k", "first", "rows", "until",
        _rows_until(F.date_sub("lo", 1)).cast("bigint").alias("before"),
        _rows_until(F.col("hi")).cast("bigint").alias("end"),
    ).withColumn("n", F.col("end") - F.col("before"))


def _centred(row: Column) -> Column:
    """Mean of the rows max(1, row - floor(w / 2)) to min(n, row + floor((w - 1) / 2)) of the period."""
    w, n = F.col("w"), F.col("n")
    start, stop = F.greatest(F.lit(1), row - F.floor(w / 2)), F.least(n, row + F.floor((w - 1) / 2))
    return _total_between(F.col("before") + start - 1, F.col("before") + stop, "total") / (stop - start + 1)


def _acceleration(row: Column) -> Column:
    """Acceleration of the centred trend at a row of the period; null on its first 2w rows."""
    w = F.col("w")
    smooth = [_centred(row - m * w) for m in range(3)]
    return F.when(row > 2 * w, ((smooth[0] - smooth[1]) / w - (smooth[1] - smooth[2]) / w) / w)


def _baseline() -> tuple[Column, Column]:
    """Mean and sample standard deviation of the daily totals in the period."""
    total = _total_between(F.col("before"), F.col("end"), "total")
    squares = _total_between(F.col("before"), F.col("end"), "squares")
    return total / F.col("n"), deviation_of_sums(F.col("n"), total, squares)


def _verdicts(reqs: DataFrame, unit_days: DataFrame) -> DataFrame:
    """The requests with their latest complete row, its centred-trend acceleration and the baseline."""
    complete = _total_at(F.col("end"), "complete") - F.col("before")
    placed = _placed(reqs, unit_days).withColumn("latest", F.when(complete > 2 * F.col("w"), complete)).where("latest IS NOT NULL")
    at = F.col("before") + F.col("latest")
    mean_val, std_val = _baseline()
    return placed.select(
        "request_id",
        F.get("rows", (at - 1).cast("int"))["day"].alias("latest_date"),
        _total_between(at - 1, at, "total").alias("weighted_score"),
        _acceleration(F.col("latest")).alias("acceleration"),
        mean_val.alias("mean_val"),
        std_val.alias("std_val"),
    )


def _charts(reqs: DataFrame, unit_days: DataFrame) -> DataFrame:
    """The control chart of every request: one row per day with reports in its scope and period."""
    mean_val, std_val = _baseline()
    before = F.col("before")

    def point(row: Column) -> Column:
        return F.struct(
            F.get("rows", (before + row - 1).cast("int"))["day"].alias("day"),
            _total_between(before + row - 1, before + row, "total").cast("bigint").alias("weighted_score"),
            _centred(row).alias("smooth"),
            _acceleration(row).alias("acceleration"),
        )

    points = F.transform(F.sequence(F.lit(1).cast("bigint"), F.col("n")), point)
    kept = _placed(reqs, unit_days).where("n > 0")
    return kept.select("request_id", (mean_val + F.col("k") * std_val).alias("ucl"), F.explode(points).alias("point")).select("request_id", "point.*", "ucl")


def _hotspots(reqs: DataFrame, cube: DataFrame) -> DataFrame:
    """Per distinct scope and period: the (unit, category) with the largest total among those with reports in it."""
    pairs = _histories(
        cube.where(F.col("unit").isNotNull() & F.col("category").isNotNull()),
        ["unit", "category"],
        {"total": F.sum("ws"), "reports": F.sum("reports")},
    ).withColumn("bucket", F.pmod(F.hash("unit", "category"), F.lit(PAIR_BUCKETS)))
    periods = reqs.select("period_key", "scope_unit", "lo", "hi").distinct()
    buckets = F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))).alias("bucket")

    def totals(scope: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        before, end = _rows_until(F.date_sub("lo", 1)), _rows_until(F.col("hi"))
        return scope.select(
            *keys, "unit", "category",
            _total_between(before, end, "total").alias("total"),
            _total_between(before, end, "reports").alias("reports"),
        ).where("reports > 0")

    def in_scope(periods: DataFrame, *keys: str) -> DataFrame:
        hospital = periods.where(F.col("scope_unit").isNull()).select("*", buckets).join(pairs, "bucket")
        one_unit = periods.join(pairs, F.col("scope_unit") == F.col("unit"))
        return totals(hospital, keys).unionByName(totals(one_unit, keys))

    largest = in_scope(periods, "period_key").groupBy("period_key").agg(F.max("total").alias("largest"))
    reached = in_scope(periods.join(largest, "period_key"), "period_key", "largest").where(F.col("total") == F.col("largest"))
    return burden_pick(reached, "total", ["period_key"])


def _distributions(reqs: DataFrame, cube: DataFrame) -> DataFrame:
    """Quadratic total of every category with reports in a request's scope and period."""
    named = cube.where(F.col("category").isNotNull())
    running = {"total": F.sum("ws"), "reports": F.sum("reports")}
    everywhere = named.groupBy("category", "day").agg(F.sum("ws").alias("ws"), F.sum("reports").alias("reports"))
    hospital = _histories(everywhere, ["category"], running).withColumn("bucket", F.pmod(F.hash("category"), F.lit(PAIR_BUCKETS)))
    units = _histories(named.where(F.col("unit").isNotNull()), ["unit", "category"], running)
    periods = reqs.select("period_key", "scope_unit", "lo", "hi").distinct()
    buckets = F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))).alias("bucket")

    def totals(scope: DataFrame) -> DataFrame:
        before, end = _rows_until(F.date_sub("lo", 1)), _rows_until(F.col("hi"))
        return scope.select(
            "period_key", "category",
            _total_between(before, end, "total").cast("bigint").alias("quadratic_total"),
            _total_between(before, end, "reports").alias("reports"),
        ).where("reports > 0").drop("reports")

    found = totals(periods.where(F.col("scope_unit").isNull()).select("*", buckets).join(hospital, "bucket")).unionByName(
        totals(periods.join(units, F.col("scope_unit") == F.col("unit")))
    )
    return reqs.select("request_id", "period_key").join(found, "period_key").select("request_id", "category", "quadratic_total")


def _prepared(scored: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requests, the reports summed per unit, category and day, and those sums per unit and day."""
    cube = materialize(
        scored.groupBy("unit", "category", "day").agg(
            score_sum("weighted_score").alias("ws"), F.count("raw_level").alias("levels"), F.count(F.lit(1)).alias("reports")
        )
    )
    unit_days = cube.groupBy("unit", "day").agg(F.sum("ws").alias("ws"), F.sum("levels").alias("levels"))
    first_day, last_day = span_of(cube)
    reqs = _requests(requests, first_day, last_day).withColumn("period_key", F.to_json(F.struct("scope_unit", "lo", "hi")))
    return reqs, cube, unit_days


def request_dashboards(scored: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """The control chart behind every valid request, day by day, with its own scope, period, window and limit.

    Smoothing, warm-up and baseline restart inside the request's period. The
    charts are written under ``out`` with ``distributions``, each request's
    quadratic total per category. Invalid requests, and those that keep no
    reports, have no rows. A rerun replaces both tables.
    """
    reqs, cube, unit_days = _prepared(scored, requests)
    asked = reqs.where("valid")
    replace_table(_distributions(asked, cube), f"{out}/distributions")
    charts = _charts(asked, unit_days).select("request_id", "day", "weighted_score", "smooth", "acceleration", "ucl")
    return replace_table(charts, f"{out}/charts")


def request_briefs(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """One brief per request_id: verdict, momentum and burden hotspot of its own scope and period.

    Requests with a null or non-positive window, or a mode that is not one of
    the three exact labels, get status 'INVALID REQUEST' and nulls elsewhere.
    """
    reqs, cube, unit_days = _prepared(scored, requests)
    asked = reqs.where("valid")
    joined = (
        reqs.select("request_id", "valid", "k", "period_key")
        .join(_verdicts(asked, unit_days), "request_id", "left")
        .join(_hotspots(asked, cube), "period_key", "left")
    )
    no_data = F.col("latest_date").isNull()
    z = z_score("weighted_score", "mean_val", "std_val")
    valid = F.col("valid")
    status = (
        F.when(~valid, F.lit(STATUS_INVALID))
        .when(no_data, F.lit(STATUS_NO_DATA))
        .otherwise(tolerance_status(z, F.col("k")))
    )
    return joined.select(
        "request_id",
        F.when(valid, F.col("latest_date")).alias("latest_date"),
        F.when(valid, F.col("weighted_score")).alias("weighted_score"),
        F.when(valid & no_data, F.lit(0.0)).when(valid, z).alias("z_score"),
        status.alias("status"),
        F.when(valid & no_data, F.lit(NOT_AVAILABLE)).when(valid, confidence_label("k")).alias("confidence"),
        F.when(valid, F.col("acceleration")).alias("acceleration"),
        F.when(valid & no_data, F.lit(NOT_AVAILABLE)).when(valid, momentum_label("acceleration")).alias("momentum"),
        F.when(valid, F.coalesce(F.col("hotspot_unit"), F.lit(NOT_AVAILABLE))).alias("hotspot_unit"),
        F.when(valid, F.coalesce(F.col("hotspot_category"), F.lit(NOT_AVAILABLE))).alias("hotspot_category"),
    )
