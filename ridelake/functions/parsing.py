"""Parsing and normalisation of feed text as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Integer text as a lenient cast reads it: surrounding white space, an
# optional sign, digits and an optional fraction that is cut off.
_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# A date written exactly as yyyy-MM-dd.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Departure time HH:mm or HH:mm:ss; hours past 23 mark trips after midnight.
_TIME_TEXT = r"^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, data_type: DataType | None = None) -> Column:
    """32-bit integer of a count, NULL when it cannot be read.

    ``'37.7'`` gives 37, ``'-0.5'`` gives 0, ``' 15 '`` gives 15; words,
    exponents, thousands separators and values outside 32 bits give NULL.
    This matches a non-ANSI string-to-int cast without touching the
    session's ANSI setting.  A column that is already numeric is cast
    with the same truncation.
    """
    col = _col(c)
    if data_type is not None and not isinstance(data_type, StringType):
        if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
            return col.try_cast(IntegerType())
        if isinstance(data_type, (FloatType, DoubleType, DecimalType)):
            return F.when(F.abs(col) < F.lit(2147483648.0), col.cast(DoubleType()).cast(IntegerType()))
        return col.cast(StringType()).try_cast(IntegerType())
    return F.regexp_extract(col, _INT_TEXT, 1).try_cast(IntegerType())


def iso_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date of text written exactly as ``yyyy-MM-dd`` and naming a real day.

    Anything else (``dd/MM/yyyy``, unpadded parts, a time part, padding,
    ``2025-02-30``) gives NULL instead of failing the job.  Another
    ``fmt`` is parsed leniently by Spark's date parser.
    """
    col = _col(c)
    if fmt != "yyyy-MM-dd":
        return F.try_to_date(col, fmt)
    return F.when(col.rlike(_ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def normalized_text(c: Column | str) -> Column:
    """Upper case with leading and trailing ASCII spaces removed.

    Tabs and no-break spaces stay, as they do in the silver layer.
    """
    return F.trim(F.upper(_col(c)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast(IntegerType()))


def hour_of_departure(c: Column | str) -> Column:
    """Hour of a departure time: the number in its first two characters when
    the text starts with two digits and a colon, else NULL.  Hours 24 and
    25 are kept (trips after midnight)."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]{2}:"), F.substring(col, 1, 2).try_cast(IntegerType()))


def departure_seconds(c: Column | str) -> Column:
    """Seconds after midnight of ``HH:mm`` or ``HH:mm:ss``, else NULL."""
    col = _col(c)
    # Once the shape is checked, the parts sit at fixed positions.
    h = F.substring(col, 1, 2).try_cast(IntegerType())
    m = F.substring(col, 4, 2).try_cast(IntegerType())
    s = F.when(F.length(col) == 8, F.substring(col, 7, 2).try_cast(IntegerType())).otherwise(F.lit(0))
    return F.when(col.rlike(_TIME_TEXT), h * 3600 + m * 60 + s)


def superseding_url(c: Column | str) -> Column:
    """URL a corrected re-delivery of a file would have: the final ``.csv``
    replaced by ``-v2.csv``.  NULL for a URL not ending in ``.csv``."""
    col = _col(c)
    return F.when(col.endswith(".csv"), F.concat(F.substr(col, F.lit(1), F.length(col) - 4), F.lit("-v2.csv")))
