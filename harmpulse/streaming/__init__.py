"""Structured Streaming jobs that keep daily harm tables and verdicts current as reports arrive."""

from harmpulse.streaming.jobs import (
    STATE_LAYOUT,
    incident_stream,
    run_control_status_stream,
    run_daily_totals_stream,
    run_hotspot_watch_stream,
    run_unit_daily_stream,
)
from harmpulse.streaming.upsert import read_current, store_changes

__all__ = [
    "STATE_LAYOUT",
    "incident_stream",
    "read_current",
    "run_control_status_stream",
    "run_daily_totals_stream",
    "run_hotspot_watch_stream",
    "run_unit_daily_stream",
    "store_changes",
]
