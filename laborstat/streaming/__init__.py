"""Streaming ingestion of extract lines, running per-round counts and current income totals."""

from laborstat.streaming.extract_stream import (
    ingest_extract_stream,
    landed_lines,
    period_count_stream,
    period_counts,
    read_period_counts,
    stream_records,
)
from laborstat.streaming.income_totals import income_changes, income_total_stream, latest_versions, read_income_totals

__all__ = [
    "income_changes",
    "income_total_stream",
    "ingest_extract_stream",
    "landed_lines",
    "latest_versions",
    "period_count_stream",
    "period_counts",
    "read_income_totals",
    "read_period_counts",
    "stream_records",
]
