"""Column expressions shared by the jobs; all run inside the JVM."""

from farebox.functions.columns import (
    assemble_timestamp,
    binary_fingerprint,
    location_label,
    minute_diff,
    month_start,
    payment_description,
    row_fingerprint,
    snake_case,
    strip_gz,
    trip_id,
    utc_instant,
    whole_number,
)

__all__ = [
    "assemble_timestamp",
    "binary_fingerprint",
    "location_label",
    "minute_diff",
    "month_start",
    "payment_description",
    "row_fingerprint",
    "snake_case",
    "strip_gz",
    "trip_id",
    "utc_instant",
    "whole_number",
]
