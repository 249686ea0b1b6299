"""Readers and writers of the incident tables and the raw CSV export lines."""

from harmpulse.sources.tables import (
    INCIDENT_SCHEMA,
    read_brief_requests,
    read_incident_csv,
    read_incidents,
    replace_table,
    table_path,
    work_folder,
)
from harmpulse.sources.csv_lines import MISSING_TOKENS, ingest_incident_lines, parse_incident_lines

__all__ = [
    "INCIDENT_SCHEMA",
    "MISSING_TOKENS",
    "ingest_incident_lines",
    "parse_incident_lines",
    "read_brief_requests",
    "read_incident_csv",
    "read_incidents",
    "replace_table",
    "table_path",
    "work_folder",
]
