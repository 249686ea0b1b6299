"""Cleaning of names and grades over a few made-up reports, and jobs run on the cleaned table."""

import datetime as dt

from harmpulse import jobs
from harmpulse.plans.cleaning import clean_incidents
from harmpulse.sources.tables import INCIDENT_SCHEMA, current_version
from tests.support import data_dir, normalized

AT = dt.datetime(2024, 5, 1)


def cleaned(spark, rows, out):
    table = spark.createDataFrame([(i, AT, AT, u, c, h, None) for i, u, c, h in rows], INCIDENT_SCHEMA)
    return {r["incident_id"]: (r["unit"], r["category"], r["harm_level"], r["changed"]) for r in clean_incidents(table, out).collect()}


def test_names_take_their_most_used_spelling(spark, tmp_path):
    rows = [
        (1, "ICU", "Falls", "A"), (1, "ICU", "Falls", "A"), (1, "ICU", "Falls", "A"),  # copies count once
        (2, "icu ", "Falls ", "b"), (3, "icu", " falls", " C "), (4, "Icu", "Fa lls", "B2"),
        (5, " ", "", ""), (6, None, None, None), (7, "Zoë", "FALLS", "ı"), (8, "ZOE", "falls", "A\n"),
    ]
    out = str(tmp_path / "out")
    assert cleaned(spark, rows, out) == {
        1: ("icu", "Falls", "A", True), 2: ("icu", "Falls", "B", True), 3: ("icu", "Falls", "C", True), 4: ("icu", "Fa lls", None, True),
        5: (None, None, None, True), 6: (None, None, None, False), 7: ("Zoë", "Falls", None, True), 8: ("ZOE", "Falls", None, True),
    }
    spellings = {(r["column"], r["stored"]): (r["chosen"], r["incidents"]) for r in spark.read.parquet(current_version(spark, out) + "/spellings.parquet").collect()}
    assert spellings["unit", "ICU"] == ("icu", 1) and spellings["unit", " "] == (None, 1) and spellings["category", "Falls "] == ("Falls", 1)


def test_cleaning_again_changes_nothing_and_other_jobs_read_the_result(spark):
    first = jobs.clean_incidents(spark, data_dir("odd"))
    tables = jobs.cleaned_tables(spark, data_dir("odd"))
    again = jobs.clean_incidents(spark, tables)
    assert again.where("changed").count() == 0
    assert normalized(again.drop("changed").collect()) == normalized(first.drop("changed").collect())
    assert jobs.daily_totals(spark, tables).count() > 0
    assert jobs.unit_name_variants(spark, tables).count() == 0
