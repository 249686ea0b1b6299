"""Verdict classifiers over kinetic figures, as Column expressions.

Every comparison is strict and is made on values rounded to ``DECIMALS``
places, so floating-point noise in sums of doubles cannot flip a verdict or a
ranking. Each classifier works on every row of every series, not only on the
latest one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmpulse.functions._util import ColumnOrName, as_col, lookup

# Decimal places kept before any threshold comparison or ranking.
DECIMALS = 9

# Tolerance modes offered to managers and their sigma multipliers k.
TOLERANCE_MODES = {"Zero Tolerance (1σ)": 1, "Standard (2σ)": 2, "Critical Only (3σ)": 3}

# Confidence wording of each sigma multiplier, and the wording for any other k.
CONFIDENCE_LEVELS = {1: "68%", 2: "95%", 3: "99.7%"}
DEFAULT_CONFIDENCE = "95%"

# Fraction of k above which a day is marginal.
WATCH_FRACTION = 0.7

# Dead band of the momentum word, and the acceleration of a critical tier.
MOMENTUM_DEAD_BAND = 0.01
CRITICAL_ACCELERATION = 0.4

STATUS_OUTSIDE = "OUTSIDE TOLERANCE"
STATUS_MARGINAL = "MARGINAL VARIANCE"
STATUS_WITHIN = "WITHIN TOLERANCE"
STATUS_NO_DATA = "NO DATA"
STATUS_INVALID = "INVALID REQUEST"

# Action word and colour code of each status.
STATUS_ACTIONS = {STATUS_OUTSIDE: "ALERT", STATUS_MARGINAL: "WATCH", STATUS_WITHIN: "STABLE", STATUS_NO_DATA: "NO DATA"}
STATUS_COLORS = {STATUS_OUTSIDE: "#FF3B30", STATUS_MARGINAL: "#FF9500", STATUS_WITHIN: "#28A745", STATUS_NO_DATA: "#86868B"}

# Acceleration tiers with their gloss; the dash is an en dash (U+2013).
TIER_CRITICAL = "CRITICAL ACCELERATION – Risk is compounding rapidly"
TIER_GAINING = "GAINING MOMENTUM – Risk is increasing"
TIER_STABLE = "STABLE / DECELERATING – Risk under control"

# Short tiers of the unit diagnosis.
SHORT_CRITICAL = "CRITICAL ACCELERATION"
SHORT_GAINING = "GAINING MOMENTUM"
SHORT_STABLE = "STABLE"


def rounded(value: ColumnOrName) -> Column:
    """Round to the comparison precision."""
    return F.round(as_col(value), DECIMALS)


def tolerance_status(z: ColumnOrName, k: ColumnOrName | int) -> Column:
    """One-sided tolerance status of a z-score: outside above k, marginal above 0.7k.

    A null z (constant or one-day baseline) is within tolerance.
    """
    zr = rounded(z)
    kc = F.lit(k) if isinstance(k, int) else as_col(k)
    return (
        F.when(zr > rounded(kc.cast("double")), F.lit(STATUS_OUTSIDE))
        .when(zr > rounded(kc * F.lit(WATCH_FRACTION)), F.lit(STATUS_MARGINAL))
        .otherwise(F.lit(STATUS_WITHIN))
    )


def status_action(status: ColumnOrName) -> Column:
    """Action word of a status."""
    return lookup(as_col(status), STATUS_ACTIONS)


def status_color(status: ColumnOrName) -> Column:
    """Display colour code of a status."""
    return lookup(as_col(status), STATUS_COLORS)


def status_prompt(status: ColumnOrName, confidence: ColumnOrName) -> Column:
    """Directive sentence of a status, starting with its action word."""
    s = as_col(status)
    return (
        F.when(
            s == STATUS_OUTSIDE,
            F.concat(F.lit("ALERT: today's total lies above the control limit ("), as_col(confidence),
                     F.lit("). Ask the named hotspot for its open reports today.")),
        )
        .when(s == STATUS_MARGINAL, F.lit("WATCH: totals have used up most of the allowed spread. Look at the next daily figure before acting."))
        .when(s == STATUS_WITHIN, F.lit("STABLE: no unusual total. Nothing to do."))
        .otherwise(F.lit("NO DATA: too few reporting days for a verdict. Choose a longer period."))
    )


def sigma_from_mode(mode: ColumnOrName) -> Column:
    """Sigma multiplier of an exactly written tolerance mode, else null."""
    return lookup(as_col(mode), TOLERANCE_MODES).cast("int")


def confidence_label(k: ColumnOrName) -> Column:
    """Confidence wording of a sigma multiplier; any other k reads as the standard one."""
    return lookup(as_col(k), CONFIDENCE_LEVELS, DEFAULT_CONFIDENCE)


def momentum_label(acceleration: ColumnOrName) -> Column:
    """Increasing / Decreasing outside the dead band, Flat inside it, N/A without data."""
    a = rounded(acceleration)
    return (
        F.when(a.isNull(), F.lit("N/A"))
        .when(a > MOMENTUM_DEAD_BAND, F.lit("Increasing"))
        .when(a < -MOMENTUM_DEAD_BAND, F.lit("Decreasing"))
        .otherwise(F.lit("Flat"))
    )


def momentum_context(acceleration: ColumnOrName) -> Column:
    """Two-way momentum sentence: rising above the dead band, cooling otherwise."""
    a = rounded(acceleration)
    return (
        F.when(a.isNull(), F.lit("N/A"))
        .when(a > MOMENTUM_DEAD_BAND, F.lit("Risk momentum is rising"))
        .otherwise(F.lit("Risk momentum is cooling"))
    )


def acceleration_tier(acceleration: ColumnOrName) -> Column:
    """Tier of an acceleration, with its gloss."""
    a = rounded(acceleration)
    return (
        F.when(a > CRITICAL_ACCELERATION, F.lit(TIER_CRITICAL))
        .when(a > 0, F.lit(TIER_GAINING))
        .otherwise(F.lit(TIER_STABLE))
    )


def short_tier(acceleration: ColumnOrName) -> Column:
    """Tier of an acceleration without gloss, as in the unit diagnosis."""
    a = rounded(acceleration)
    return (
        F.when(a > CRITICAL_ACCELERATION, F.lit(SHORT_CRITICAL))
        .when(a > 0, F.lit(SHORT_GAINING))
        .otherwise(F.lit(SHORT_STABLE))
    )


def tier_headline(tier: ColumnOrName) -> Column:
    """The tier text before its en dash, trailing space kept."""
    return F.substring_index(as_col(tier), "–", 1)


def trajectory_direction(acceleration: ColumnOrName) -> Column:
    """Up arrow for a positive acceleration, down arrow otherwise."""
    return F.when(rounded(acceleration) > 0, F.lit("↑")).otherwise(F.lit("↓"))


def trajectory_wording(acceleration: ColumnOrName) -> Column:
    """'compounding' for a positive acceleration, 'stabilizing' otherwise."""
    return F.when(rounded(acceleration) > 0, F.lit("compounding")).otherwise(F.lit("stabilizing"))
