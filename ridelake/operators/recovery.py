"""Repair of trip records whose date or count can't be read, from the record itself."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import iso_date, lenient_int
from ridelake.operators.cleaning import audit_time
from ridelake.operators.modeling import group_stats
from ridelake.spec import RIDERSHIP, RidershipSpec

_TIME = r"( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?"
_DAY_FIRST = rf"^\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_TIME}\s*$"
_YEAR_FIRST = rf"^\s*([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}\s*$"


def readable_date(text: Column) -> Column:
    """``yyyy-MM-dd`` for a real day written day/month/year or year-month-day,
    alone or before a time; NULL for any other text."""

    def written(pattern: str, *order: int) -> Column:
        parts = [F.lpad(F.regexp_extract(text, pattern, k), 4 if n == 0 else 2, "0") for n, k in enumerate(order)]
        return F.when(text.rlike(pattern), F.concat_ws("-", *parts))

    found = F.coalesce(written(_DAY_FIRST, 3, 2, 1), written(_YEAR_FIRST, 1, 2, 3))
    return F.when(iso_date(found).isNotNull(), found)


def counted_by_turnstile(start: Column, end: Column) -> Column:
    """Passengers between two turnstile readings, if both are whole numbers and
    the difference is a possible count."""
    a, b = (F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("decimal(38,0)")) for c in (start, end))
    return F.when((b - a).between(0, 2147483647), (b - a).cast("string"))


def repair(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """``raw`` with unreadable dates and counts repaired where the record allows
    it.  ``_original`` holds both texts as delivered, NULL for rows left alone."""
    date, count = F.col(spec.raw(spec.date)), F.col(spec.raw(spec.count))
    new_date = F.when(date.isNotNull() & iso_date(date).isNull(), readable_date(date))
    parsed = lenient_int(count)
    turnstile = counted_by_turnstile(F.col(spec.raw(spec.turnstile_start)), F.col(spec.raw(spec.turnstile_end)))
    new_count = F.when(parsed.isNull() | (parsed < spec.min_count), turnstile)
    mended = new_date.isNotNull() | new_count.isNotNull()
    return raw.withColumns({
        "_original": F.when(mended, F.struct(date.alias("data"), count.alias("qtde_passageiros"))),
        spec.raw(spec.date): F.coalesce(new_date, date),
        spec.raw(spec.count): F.coalesce(new_count, count),
    })


def recovered_fact(silver: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """The daily fact of silver rows refined from repaired records, with the
    number of trips that were repaired."""
    keys = [spec.route, spec.date]
    mended = silver.withColumn("_mended", F.col("_ORIGINAL").isNotNull().cast("long"))
    return group_stats(mended, keys, spec.count, F.sum("_mended").alias("recovered_viagens")).withColumn(spec.aggregated_at, audit_time(now))
