"""Column expressions shared by the operators: lenient parsing of feed text,
string normalisation and calendar attributes.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from ridelake.functions.parsing import (
    departure_seconds,
    hour_of_departure,
    iso_date,
    lenient_int,
    normalized_text,
    superseding_url,
    utc_date,
)
from ridelake.functions.calendar import calendar_parts

__all__ = [
    "calendar_parts",
    "departure_seconds",
    "hour_of_departure",
    "iso_date",
    "lenient_int",
    "normalized_text",
    "superseding_url",
    "utc_date",
]
