"""Harm quantisation: grades to linear levels, quadratic weights and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.functions._util import ColumnOrName, as_col, lookup

# Ordinal harm grades and their linear levels (A = no harm ... I = catastrophic).
HARM_GRADES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7, "H": 8, "I": 9}

# Clinical label of each linear harm level.
HARM_LABELS = {
    1: "No Harm / Near Miss",
    2: "Minimal Harm",
    3: "Low Harm",
    4: "Moderate Harm",
    5: "Significant Harm",
    6: "Severe Harm",
    7: "Life-Threatening Harm",
    8: "Death / Sentinel Event",
    9: "Catastrophic Harm",
}

# Label used when a level is missing or outside the scale.
UNKNOWN_LABEL = "Unknown"


def score_linear(grade: ColumnOrName = "harm_level") -> Column:
    """Linear level 1..9 of an exactly matching grade (case-sensitive, untrimmed), else null."""
    return lookup(as_col(grade), HARM_GRADES).cast("int")


def score_quadratic(grade: ColumnOrName = "harm_level") -> Column:
    """Quadratic weight (level squared) so that severe incidents dominate sums; null with the level."""
    level = score_linear(grade)
    return (level * level).cast("int")


def harm_label(level: ColumnOrName = "raw_level") -> Column:
    """Clinical label of a linear level; ``Unknown`` for null or out-of-scale levels."""
    return lookup(as_col(level), HARM_LABELS, UNKNOWN_LABEL)


def occurrence_day(ts: ColumnOrName = "occurred_at") -> Column:
    """Calendar day of an occurrence timestamp."""
    return F.to_date(as_col(ts))


def with_scores(incidents: DataFrame, grade: str = "harm_level", ts: str = "occurred_at") -> DataFrame:
    """Attach ``day``, ``raw_level`` and ``weighted_score`` to incident rows."""
    return incidents.withColumns(
        {
            "day": occurrence_day(ts),
            "raw_level": score_linear(grade),
            "weighted_score": score_quadratic(grade),
        }
    )
