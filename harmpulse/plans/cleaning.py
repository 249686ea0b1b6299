"""A cleaned incident table: each incident once, names in one spelling, grades repaired.

Names are compared without regard to case and to spaces at their ends. The
spelling that most incidents use is given to all of them. The chosen spellings
are stored with the table, so that anybody can see what was merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.operators.aggregates import materialize, one_row_per_incident
from harmpulse.sources.tables import replace_tables

NAMED = ["unit", "category"]
#: The columns of a report in the order in which differing rows of one id are compared.
REPORT = ["occurred_at", "reported_at", "unit", "category", "harm_level"]


def trimmed(name: str | Column) -> Column:
    """A text with plain spaces for no-break ones and none at its ends; null if nothing is left."""
    return F.nullif(F.trim(F.translate(name, "\u00a0", " ")), F.lit(""))


def repaired_grade(grade: str | Column) -> Column:
    """The capital of a single letter A to I in either case; null for anything else."""
    return F.when(trimmed(grade).rlike(r"\A[A-Ia-i]\z"), F.upper(trimmed(grade)))


def spellings(incidents: DataFrame) -> DataFrame:
    """Rows (column, stored, chosen, incidents) for every stored spelling of a unit or category.

    ``chosen`` is the spelling that most incidents of the same name use, ties by
    code point order, and null for blank names. Copies of an incident count once.
    """
    pairs = materialize(one_row_per_incident(incidents, REPORT).groupBy(*NAMED).agg(F.count(F.lit(1)).alias("incidents")))
    stored = None
    for name in NAMED:
        rows = pairs.where(F.col(name).isNotNull()).groupBy(F.lit(name).alias("column"), F.col(name).alias("stored")).agg(F.sum("incidents").alias("incidents"))
        stored = rows if stored is None else stored.unionByName(rows)
    stored = stored.withColumns({"spelling": trimmed("stored"), "name": F.lower(trimmed("stored"))})
    by_spelling = stored.groupBy("column", "name", "spelling").agg(F.sum("incidents").alias("n"))
    most_used = F.min_by("spelling", F.struct((-F.col("n")).alias("n"), "spelling"))
    chosen = by_spelling.where(F.col("name").isNotNull()).groupBy("column", "name").agg(most_used.alias("chosen"))
    return stored.join(chosen, ["column", "name"], "left").select("column", "stored", "chosen", "incidents")


def clean_incidents(incidents: DataFrame, out: str) -> DataFrame:
    """One cleaned row per incident, with ``changed`` telling whether a name or the grade was altered.

    Written under ``out`` as tables ``incidents`` and ``spellings`` of one
    version, which ``current_version(spark, out)`` finds: pass that folder to
    any job to run it on the cleaned reports. Cleaning them again changes
    nothing. A rerun replaces both tables. Ids are taken to be never null.
    """
    used = materialize(spellings(incidents))
    rows = one_row_per_incident(incidents, [*REPORT, "narrative"])
    for name in NAMED:
        chosen = used.where(F.col("column") == name).select(F.col("stored").alias(name), F.col("chosen").alias(f"_{name}"))
        rows = rows.join(chosen, name, "left")
    repaired = {**{name: F.col(f"_{name}") for name in NAMED}, "harm_level": repaired_grade("harm_level")}
    same = [F.col(name).eqNullSafe(value) for name, value in repaired.items()]
    cleaned = rows.select(
        "incident_id", "occurred_at", "reported_at", *(value.alias(name) for name, value in repaired.items()), "narrative", (~(same[0] & same[1] & same[2])).alias("changed")
    )
    return replace_tables({"spellings": used, "incidents": cleaned}, out)["incidents"]
