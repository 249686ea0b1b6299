"""Parse raw CSV export lines into typed incident rows and a quarantine.

Each export file starts with a header naming its columns in any order; columns
bind by header name. Fields are split on commas outside double quotes, quoted
fields lose their quotes and doubled quotes collapse. A data line becomes an
incident when it has exactly as many fields as its header and a valid Date;
otherwise it is quarantined with the reason. Everything runs as Spark string
and array expressions, one line per row, with the header attached by a join
on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmpulse.sources.tables import replace_table, store_table

# Field values read as missing (the missing-value tokens of common CSV readers).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# A field with the comma after it, matched from left to right; commas between quotes belong to the field. The line gets a
# last comma, which ends an unclosed quote too. Nothing is tried twice, so long fields take no extra time or stack.
FIELD = r'(?:[^",]++|"(?:[^",]++|,(?!\z))*+"?+)*+,'

# Accepted Date layouts: a calendar day, optionally with a time of day.
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"


def _clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field and collapse doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _fields(text: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD), F.lit(0))
    return F.transform(fields, lambda f: _unquote(f.substr(F.lit(1), F.length(f) - 1)))


def _missing_to_null(value: Column) -> Column:
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _parse_date(raw: Column) -> Column:
    """Timestamp of a valid Date field, null for anything else.

    The layout is checked by pattern; the cast then rejects impossible
    calendar values (2024-02-30, hour 24, second 60) by returning null.
    """
    return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("timestamp_ntz"))


def check_incident_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty data line with its bound fields, field-count check and parsed Date.

    Fields are split on the data lines themselves; only the header array of
    each file travels through the join on the file name.
    """
    cleaned = lines.select(
        "file_name", "line_no", _clean_line(F.col("line"), F.col("line_no")).alias("text")
    )
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", _fields(F.col("text")).alias("header")
    )
    data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", _fields(F.col("text")).alias("fields")
    )
    joined = data.join(headers, "file_name", "inner")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

    return joined.select(
        "file_name",
        "line_no",
        (F.size("fields") == F.size("header")).alias("count_ok"),
        field("Date").alias("raw_date"),
        field("Unit").alias("unit"),
        field("Category").alias("category"),
        field("Harm_Level").alias("harm_level"),
    ).withColumn("occurred_at", _parse_date(F.col("raw_date")))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (incidents, rejects)."""
    ok = F.col("count_ok") & F.col("occurred_at").isNotNull()
    good = checked.where(ok).select(
        "file_name",
        "line_no",
        "occurred_at",
        _missing_to_null(F.col("unit")).alias("unit"),
        _missing_to_null(F.col("category")).alias("category"),
        _missing_to_null(F.col("harm_level")).alias("harm_level"),
    )
    rejects = checked.where(~ok).select(
        "file_name",
        "line_no",
        F.when(F.col("count_ok"), F.lit(REASON_BAD_DATE)).otherwise(F.lit(REASON_FIELD_COUNT)).alias("reason"),
        F.when(F.col("count_ok"), F.col("raw_date")).alias("raw_date"),
    )
    return good, rejects


def parse_incident_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw export lines into (incidents, rejects).

    incidents: file_name, line_no, occurred_at, unit, category, harm_level.
    rejects: file_name, line_no, reason ('field_count' or 'bad_date'), raw_date.
    Together they cover every non-empty data line exactly once.
    """
    return split_checked(check_incident_lines(lines))


def ingest_incident_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once and store the incidents and the quarantine under ``out_dir``.

    A rerun replaces both tables, so no line is ever counted twice; the
    returned DataFrames read the stored tables.
    """
    good, rejects = split_checked(store_table(check_incident_lines(lines), "checked-lines"))
    return replace_table(good, f"{out_dir}/incidents"), replace_table(rejects, f"{out_dir}/rejects")
