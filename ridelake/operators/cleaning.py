"""Bronze -> silver refinement.

The order of the steps is part of the result.  Deduplication runs first, on
the raw text of the key, and keeps one arbitrary-but-deterministic survivor
per key; only then are rows validated, so an invalid survivor takes its valid
twins with it.  The date is null-checked before it is parsed, so a date that
cannot be parsed reaches silver as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelake.functions.parsing import iso_date, lenient_int, normalized_text
from ridelake.spec import RIDERSHIP, RidershipSpec


def audit_time(now: datetime | None) -> Column:
    """The run's clock as a column: a fixed instant for repeatable runs,
    else the query's start time."""
    return F.current_timestamp() if now is None else F.lit(now)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name; refuse names that would collide."""
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        dupes = sorted({u for u in upper if upper.count(u) > 1})
        raise ValueError(f"column names collide after upper-casing: {dupes}")
    return df.toDF(*upper)


def dedup_keys(df: DataFrame, spec: RidershipSpec = RIDERSHIP) -> list[str]:
    """Dedup key present in ``df``: the fixed keys plus optional ones that exist."""
    missing = [k for k in spec.dedup_keys if k not in df.columns]
    if missing:
        raise ValueError(f"refinement needs columns {missing}; found {df.columns}")
    return list(spec.dedup_keys) + [k for k in spec.optional_dedup_keys if k in df.columns]


def survivor_order(spec: RidershipSpec = RIDERSHIP) -> list[Column]:
    """Ordering that puts a key's surviving row first."""
    return [F.col(c).desc_nulls_last() for c in spec.survivor_order]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key, NULL equal to NULL.

    With ``order_by`` the first row in that order survives.  The filter on
    ``row_number() == 1`` plans as a partial window group limit ahead of the
    shuffle, so a hot key is cut to one row per input partition before it
    moves.  Without ``order_by`` an arbitrary row survives
    (``dropDuplicates``).
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def parse_dates(df: DataFrame, cols: Iterable[str], fmt: str = "yyyy-MM-dd", suffix: str = "_DATE") -> DataFrame:
    """Add ``<col><suffix>``: the date of text in format ``fmt``, else NULL."""
    return df.withColumns({f"{c}{suffix}": iso_date(c, fmt) for c in cols})


def cast_ints(df: DataFrame, cols: Iterable[str], suffix: str = "_INT") -> DataFrame:
    """Add ``<col><suffix>``: the lenient 32-bit integer of the column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({f"{c}{suffix}": lenient_int(c, types[c]) for c in cols})


def drop_unparsed(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose parsed column ``col`` is NULL."""
    return df.where(F.col(col).isNotNull())


def filter_min(df: DataFrame, col: str, minimum: int = 0) -> DataFrame:
    """Keep rows with ``col`` at least ``minimum`` (zero stays by default)."""
    return df.where(F.col(col) >= F.lit(minimum))


def replace_columns(df: DataFrame, replacements: dict[str, str]) -> DataFrame:
    """Drop each raw column and rename its typed copy to the raw name.

    ``replacements`` maps raw name -> typed column.  The typed columns move
    to the end, in the order given.
    """
    typed = set(replacements.values())
    keep = [c for c in df.columns if c not in replacements and c not in typed]
    return df.select(*keep, *[F.col(t).alias(raw) for raw, t in replacements.items()])


def normalize_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Upper-case and trim every string column found in the schema."""
    skip = set(exclude)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]
    return df.withColumns({c: normalized_text(c) for c in cols}) if cols else df


def add_audit_timestamp(df: DataFrame, name: str, now: datetime | None = None) -> DataFrame:
    """Append audit column ``name`` holding the run clock."""
    return df.withColumn(name, audit_time(now))


def validate_and_type(survivors: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """Steps after deduplication: null checks, parsing, count filters,
    column swap, string normalisation and the processing stamp."""
    df = drop_null_keys(survivors, [spec.route, spec.date])
    df = parse_dates(df, [spec.date], spec.date_format)
    df = cast_ints(df, [spec.count])
    df = drop_unparsed(df, f"{spec.count}_INT")
    df = filter_min(df, f"{spec.count}_INT", spec.min_count)
    df = replace_columns(df, {spec.date: f"{spec.date}_DATE", spec.count: f"{spec.count}_INT"})
    df = normalize_strings(df, spec.normalize_exclude)
    return add_audit_timestamp(df, spec.processed_at, now)


def refine(raw: DataFrame, spec: RidershipSpec = RIDERSHIP, now: datetime | None = None) -> DataFrame:
    """Bronze rows -> silver rows, in the documented step order.

    Column names are upper-cased; one row survives per raw
    (LINHA, DATA[, HORA]) -- the latest load, then largest source URL, then
    largest line number; rows with a NULL route or date are dropped; the
    date and count are parsed; unreadable and negative counts are dropped;
    every string column is upper-cased and trimmed; ``_PROCESSED_AT`` is
    stamped.
    """
    df = normalize_column_names(raw)
    df = dedup_by_key(df, dedup_keys(df, spec), survivor_order(spec))
    return validate_and_type(df, spec, now)


# Reasons a raw row does not reach silver, in the order the rules apply.
DROP_REASONS = ("duplicate", "null_route", "null_date", "bad_count", "negative_count")


def survivor_reason(spec: RidershipSpec = RIDERSHIP, types: dict | None = None) -> Column:
    """Why a dedup survivor (upper-case names) is dropped, or ``'kept'``."""
    dtype = (types or {}).get(spec.count)
    count = lenient_int(spec.count, dtype)
    return (
        F.when(F.col(spec.route).isNull(), "null_route")
        .when(F.col(spec.date).isNull(), "null_date")
        .when(count.isNull(), "bad_count")
        .when(count < F.lit(spec.min_count), "negative_count")
        .otherwise("kept")
    )


def key_survivors_with_counts(raw: DataFrame, spec: RidershipSpec = RIDERSHIP, carry: Sequence[str] = ()) -> DataFrame:
    """One row per raw dedup key: the key, the survivor's ordering columns,
    its count and any ``carry`` columns (upper-case names), ``_N_ROWS`` (raw
    rows sharing the key) and ``_REASON`` (what the refinement does with
    the survivor).

    A single aggregation: each map task combines its rows per key before
    the shuffle, so a key holding a large share of the rows moves as one
    partial row per task.  The survivor is the greatest row under the
    survivor order, the same row :func:`refine` keeps.  Only the columns
    named are read from the input.
    """
    df = normalize_column_names(raw)
    keys = dedup_keys(df, spec)
    order = list(spec.survivor_order)
    rest = [c for c in [spec.count, *carry] if c not in keys and c not in order]
    types = {f.name: f.dataType for f in df.schema.fields}
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_N_ROWS"), best)
    flat = agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest], "_N_ROWS")
    return flat.withColumn("_REASON", survivor_reason(spec, types))
