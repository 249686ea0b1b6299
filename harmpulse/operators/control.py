"""Statistical control: baselines, limits, z-scores and acceleration bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.functions.classify import TOLERANCE_MODES, rounded


def z_score(value: str | Column, mean: str | Column, std: str | Column) -> Column:
    """(value - mean) / std; null when std is 0 or null, never NaN or infinite."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(mean) if isinstance(mean, str) else mean
    s = F.col(std) if isinstance(std, str) else std
    return F.when(s != 0, F.try_divide(v - m, s))


def squared(value: str | Column) -> Column:
    """The exact square of a whole number."""
    v = (F.col(value) if isinstance(value, str) else value).cast("decimal(18,0)")
    return v * v


def deviation_of_sums(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation of ``n`` whole numbers from their sum and sum of squares; null for fewer than two.

    The difference is taken in whole numbers, so a constant series has a deviation of exactly 0.
    """
    spread = n.cast("decimal(10,0)") * squares - total.cast("decimal(19,0)") * total.cast("decimal(19,0)")
    return F.sqrt(F.when(n > 1, spread.cast("double") / n / (n - 1)))


def baseline_stats(daily: DataFrame, value: str = "weighted_score") -> DataFrame:
    """One row: mean and sample standard deviation of the unsmoothed daily totals, and the day count."""
    return daily.agg(
        F.avg(value).alias("mean_val"),
        F.stddev_samp(value).alias("std_val"),
        F.count(F.lit(1)).alias("days"),
    )


def upper_control_limits(baseline: DataFrame) -> DataFrame:
    """One row per tolerance mode: ucl = mean + k * std (no lower limit)."""
    modes = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("mode")) for m, k in TOLERANCE_MODES.items()])
    return (
        baseline.select(F.explode(modes).alias("m"), "mean_val", "std_val")
        .select(
            F.col("m.k").cast("int").alias("k"),
            F.col("m.mode").alias("mode"),
            (F.col("mean_val") + F.col("m.k") * F.col("std_val")).alias("ucl"),
        )
    )


def acceleration_band(view: DataFrame, value: str = "acceleration", sigmas: float = 2.0) -> DataFrame:
    """One row: mean and sample std of the accelerations, and mean -/+ 2 std."""
    return (
        view.agg(F.avg(value).alias("accel_mean"), F.stddev_samp(value).alias("accel_std"))
        .withColumn("lower", F.col("accel_mean") - F.lit(sigmas) * F.col("accel_std"))
        .withColumn("upper", F.col("accel_mean") + F.lit(sigmas) * F.col("accel_std"))
    )


def is_anomaly(acceleration: str | Column, upper: str | Column) -> Column:
    """abs(acceleration) strictly above the upper band limit; false without a band."""
    a = F.col(acceleration) if isinstance(acceleration, str) else acceleration
    u = F.col(upper) if isinstance(upper, str) else upper
    return F.coalesce(rounded(F.abs(a)) > rounded(u), F.lit(False))
