"""Column expressions: harm scores, verdict classifiers and display labels."""

from harmpulse.functions.scoring import (
    HARM_GRADES,
    HARM_LABELS,
    harm_label,
    occurrence_day,
    score_linear,
    score_quadratic,
    with_scores,
)
from harmpulse.functions.classify import (
    acceleration_tier,
    confidence_label,
    momentum_context,
    momentum_label,
    rounded,
    short_tier,
    sigma_from_mode,
    status_action,
    status_color,
    status_prompt,
    tier_headline,
    tolerance_status,
    trajectory_direction,
    trajectory_wording,
)
from harmpulse.functions.formatting import (
    fixed_decimals,
    grouped_integer,
    iso_date,
    long_date,
    month_day,
    rounded_level,
)

__all__ = [
    "HARM_GRADES",
    "HARM_LABELS",
    "acceleration_tier",
    "confidence_label",
    "fixed_decimals",
    "grouped_integer",
    "harm_label",
    "iso_date",
    "long_date",
    "momentum_context",
    "momentum_label",
    "month_day",
    "occurrence_day",
    "rounded",
    "rounded_level",
    "score_linear",
    "score_quadratic",
    "short_tier",
    "sigma_from_mode",
    "status_action",
    "status_color",
    "status_prompt",
    "tier_headline",
    "tolerance_status",
    "trajectory_direction",
    "trajectory_wording",
    "with_scores",
]
