"""CSV export parsing checked against Python's csv module applied line by line."""

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from harmpulse import jobs
from harmpulse.sources.csv_lines import MISSING_TOKENS, parse_incident_lines
from tests.support import data_dir, normalized

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")


def parse_date(raw):
    if raw is None or not DATE_RE.match(raw):
        return None
    try:
        fmt = "%Y-%m-%d %H:%M:%S" if " " in raw else "%Y-%m-%d"
        return dt.datetime.strptime(raw, fmt)
    except ValueError:
        return None


def brute_force(lines: pd.DataFrame):
    good, bad = [], []
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header = None
        for line_no, text in zip(group["line_no"], group["line"]):
            if text.endswith("\r"):
                text = text[:-1]
            if line_no == 1:
                text = text[1:] if text.startswith("\ufeff") else text
                header = next(csv.reader([text]))
                continue
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad.append((name, int(line_no), "field_count", None))
                continue
            row = dict(zip(header, fields))
            ts = parse_date(row.get("Date"))
            if ts is None:
                bad.append((name, int(line_no), "bad_date", row.get("Date")))
                continue

            def val(key):
                v = row.get(key)
                return None if v in MISSING_TOKENS else v

            good.append((name, int(line_no), ts, val("Unit"), val("Category"), val("Harm_Level")))
    return good, bad


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_line_by_line_reading(spark, copy):
    path = os.path.join(data_dir(copy), "incident_csv.parquet")
    lines = spark.read.parquet(path)
    good, bad = parse_incident_lines(lines)
    want_good, want_bad = brute_force(pd.read_parquet(path))
    assert normalized(good.collect()) == normalized(want_good)
    assert normalized(bad.collect()) == normalized(want_bad)


def test_every_data_line_is_parsed_or_rejected_once(spark):
    tables = data_dir("sf0.01")
    parsed = [(r.file_name, r.line_no) for r in jobs.scan_incidents_csv(spark, tables).collect()]
    # A rerun replaces the stored outputs instead of adding to them.
    rejected = [(r.file_name, r.line_no) for r in jobs.csv_rejects(spark, tables).collect()]
    again = jobs.scan_incidents_csv(spark, tables).count()
    assert again == len(parsed)
    keys = parsed + rejected
    assert len(keys) == len(set(keys))
    lines = spark.read.parquet(os.path.join(tables, "incident_csv.parquet"))
    data_lines = lines.where("line_no > 1 AND regexp_replace(line, '\\r$', '') != ''").count()
    assert len(keys) == data_lines


def test_quoted_fields_reordered_header_and_tokens(spark):
    # Made-up export lines covering quoting, a byte-order mark and missing-value tokens.
    rows = [
        ("f.csv", 1, "\ufeffUnit,Harm_Level,Date,Category,Notes\r"),
        ("f.csv", 2, 'ICU,"B",2024-01-05,"Falls, slips and trips","said ""hi"""\r'),
        ("f.csv", 3, "N/A,C,2024-01-05 13:00:00,NULL,x\r"),
        ("f.csv", 4, "ICU,C,2024-02-30,Fall,x\r"),
        ("f.csv", 5, "ICU,C,2024-02-01,Fall\r"),
        ("f.csv", 6, "\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = parse_incident_lines(lines)
    got = {r.line_no: r for r in good.collect()}
    assert got[2].category == "Falls, slips and trips" and got[2].harm_level == "B" and got[2].unit == "ICU"
    assert got[3].unit is None and got[3].category is None
    assert got[3].occurred_at == dt.datetime(2024, 1, 5, 13, 0, 0)
    rejected = {r.line_no: (r.reason, r.raw_date) for r in bad.collect()}
    assert rejected == {4: ("bad_date", "2024-02-30"), 5: ("field_count", None)}


def test_long_quoted_fields_and_leftover_returns(spark):
    # Made-up lines: a field of 20,000 doubled quotes, and a date with a second carriage return.
    rows = [("f", 1, "Date,Unit,Category,Harm_Level"), ("f", 2, '2024-01-05,"' + '""' * 20000 + ',x",Fall,B'), ("f", 3, '"2024-01-05\r",ICU,Fall,B'), ("f", 4, "2024-01-05,ICU,Fall,")]
    good, bad = parse_incident_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {r.line_no: (r.unit, r.harm_level) for r in good.collect()}
    assert got == {2: ('"' * 20000 + ",x", "B"), 4: ("ICU", None)}
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "bad_date")]
