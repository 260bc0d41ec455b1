"""Data-quality reporting of the refinement: row counts, drop rates, drop
reasons and the quarantine of rejected rows.

The figures come from one aggregation of the raw rows per dedup key
(:func:`key_survivors_with_counts`), so a report never re-runs the
refinement a second time just to count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelake.functions.parsing import iso_date
from ridelake.operators.cleaning import (
    dedup_keys,
    key_survivors_with_counts,
    normalize_column_names,
    survivor_reason,
)
from ridelake.spec import RIDERSHIP, RidershipSpec

# Ranges of key hashes whose rows are counted to find large keys.
KEY_PARTS = 1 << 18


def drop_pct(rows_in: Column, rows_dropped: Column) -> Column:
    """``dropped / in * 100``, unrounded; 0 when nothing came in."""
    return F.coalesce(F.try_divide(rows_dropped.cast("double"), rows_in.cast("double")) * F.lit(100.0), F.lit(0.0))


def with_drop_rate(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Add ``rows_dropped``, ``drop_pct`` and ``alert`` to rows holding
    ``rows_in`` and ``rows_kept``.  The alert fires strictly above the
    threshold: 10 % exactly does not warn."""
    out = df.withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))
    out = out.withColumn("drop_pct", drop_pct(F.col("rows_in"), F.col("rows_dropped")))
    return out.withColumn("alert", F.col("drop_pct") > F.lit(float(threshold)))


def quality_report(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """One row: rows in, kept, dropped, drop percentage and the alert flag.

    Duplicates count as dropped.  Rows in and rows kept come out of the
    same pass over the raw rows.
    """
    k = key_survivors_with_counts(raw, spec)
    agg = k.agg(
        F.coalesce(F.sum("_N_ROWS"), F.lit(0)).cast(LongType()).alias("rows_in"),
        F.count(F.when(F.col("_REASON") == "kept", 1)).cast(LongType()).alias("rows_kept"),
    )
    return with_drop_rate(agg, spec.drop_alert_pct).select(
        "rows_in", "rows_kept", "rows_dropped", "drop_pct", "alert"
    )


def quality_alert(report: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Rows of a report whose drop rate is strictly above ``threshold``."""
    return report.where(F.col("drop_pct") > F.lit(float(threshold)))


def drop_reasons(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Rows per first failed rule, ``'kept'`` for rows that reach silver.

    A row that is not its key's survivor is a ``'duplicate'``; the
    survivor is then checked for a NULL route, a NULL raw date, an
    unreadable count and a negative count, in that order.  The counts add
    up to the raw row count.
    """
    k = key_survivors_with_counts(raw, spec)
    per_key = k.select(
        F.col("_REASON").alias("reason"),
        (F.col("_N_ROWS") - 1).alias("_dups"),
    )
    return (
        per_key.select(
            F.explode(
                F.array(
                    F.struct(F.col("reason"), F.lit(1).cast(LongType()).alias("n")),
                    F.struct(F.lit("duplicate").alias("reason"), F.col("_dups").cast(LongType()).alias("n")),
                )
            ).alias("r")
        )
        .groupBy(F.col("r.reason").alias("reason"))
        .agg(F.sum("r.n").cast(LongType()).alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )


def quality_by_service_date(raw: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Drop rate per parsed service date (NULL for unreadable dates).

    The raw date text is part of the dedup key, so every key falls in one
    service date and the per-key aggregate rolls straight up.
    """
    k = key_survivors_with_counts(raw, spec)
    agg = k.groupBy(iso_date(spec.date).alias("service_date")).agg(
        F.sum("_N_ROWS").cast(LongType()).alias("rows_in"),
        F.count(F.when(F.col("_REASON") == "kept", 1)).cast(LongType()).alias("rows_kept"),
    )
    return with_drop_rate(agg, spec.drop_alert_pct).select(
        "service_date", "rows_in", "rows_kept", "rows_dropped", "drop_pct", "alert"
    )


def quality_by_source_file(raw: DataFrame, silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Drop rate per delivered file.

    Silver holds the source URL upper-cased, so kept rows are matched to a
    raw URL through its upper-cased form.  Both sides are aggregated to one
    row per file before they meet.
    """
    url = spec.raw(spec.source_url)
    rows_in = raw.groupBy(F.col(url).alias("_source_url")).agg(F.count(F.lit(1)).alias("rows_in"))
    kept = silver.groupBy(F.col(spec.source_url).alias("_k")).agg(F.count(F.lit(1)).alias("rows_kept"))
    joined = rows_in.join(kept, F.upper(F.col("_source_url")).eqNullSafe(F.col("_k")), "left")
    out = joined.select("_source_url", "rows_in", F.coalesce("rows_kept", F.lit(0)).cast(LongType()).alias("rows_kept"))
    return with_drop_rate(out, spec.drop_alert_pct).select(
        "_source_url", "rows_in", "rows_kept", "rows_dropped", "drop_pct", "alert"
    )


def quarantine(raw: DataFrame, spec: RidershipSpec = RIDERSHIP, chunk_rows: int = 100_000) -> DataFrame:
    """Every raw row the refinement drops, all columns unchanged, with its reason.

    Rows are ranked within their key, which shuffles them once.  Keys that may
    hold more than ``chunk_rows`` rows are found first, by counting rows per
    range of key hashes; they take the way of :func:`rejects_of_large_keys`, so
    that none of them sits in one task."""
    keys = [spec.raw(k) for k in dedup_keys(normalize_column_names(raw), spec)]
    part = F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS))
    sizes = raw.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    large = [r.part for r in sizes.where(F.col("n") > chunk_rows).collect()]
    if not large:
        return rejects_by_rank(raw, keys, spec)
    in_large = part.isin(large)
    return rejects_by_rank(raw.where(~in_large), keys, spec).unionByName(rejects_of_large_keys(raw.where(in_large), spec, chunk_rows))


def rejects_by_rank(raw: DataFrame, keys: Sequence[str], spec: RidershipSpec) -> DataFrame:
    """Dropped rows with their reason: all but the first of each key, and the first
    where it fails a rule."""
    first = [F.col(spec.raw(c)).desc_nulls_last() for c in (*spec.survivor_order, spec.count)]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*first))
    types = {f.name.upper(): f.dataType for f in raw.schema.fields}
    reason = F.when(F.col("_rank") > 1, "duplicate").otherwise(survivor_reason(spec, types))
    return raw.withColumn("_rank", rank).withColumn("reason", reason).where(F.col("reason") != "kept").drop("_rank")


def rejects_of_large_keys(raw: DataFrame, spec: RidershipSpec, chunk_rows: int) -> DataFrame:
    """Dropped rows with their reason, for keys with any number of rows.

    Exact repeated rows are first collapsed to one row with a multiplicity,
    so a large group of copies never sits in one task.  Each distinct row is
    then joined to its key's survivor: of the copies equal to the survivor,
    one carries the survivor's reason and the others are duplicates; all
    other copies are duplicates.  Rows are expanded back to their
    multiplicity in chunks of at most ``chunk_rows`` that are spread over
    the cluster before they are exploded.
    """
    cols = raw.columns
    upper = {c: c.upper() for c in cols}
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    keys_upper = dedup_keys(normalize_column_names(raw), spec)
    lower_of = {v: k for k, v in upper.items()}
    keys = [lower_of[k] for k in keys_upper]
    ident = [lower_of[c] for c in spec.survivor_order]
    surv = key_survivors_with_counts(raw, spec).select(
        *[F.col(k).alias(f"_s_{lower_of[k]}") for k in keys_upper],
        *[F.col(c).alias(f"_s_{lower_of[c]}") for c in spec.survivor_order],
        F.col("_REASON").alias("_s_reason"),
    )
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = e if cond is None else cond & e
    j = distinct.join(surv, cond, "inner")
    is_surv = None
    for c in ident:
        e = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        is_surv = e if is_surv is None else is_surv & e
    j = j.withColumn("_is_surv", is_surv)
    dup_n = F.when(F.col("_is_surv"), F.col("_m") - 1).otherwise(F.col("_m"))
    parts = F.array(
        F.struct(F.lit("duplicate").alias("reason"), dup_n.alias("n")),
        F.struct(
            F.col("_s_reason").alias("reason"),
            F.when(F.col("_is_surv") & (F.col("_s_reason") != "kept"), F.lit(1)).otherwise(F.lit(0)).cast(LongType()).alias("n"),
        ),
    )
    per = j.select(*cols, F.explode(parts).alias("_p")).select(*cols, "_p.reason", F.col("_p.n").alias("_n")).where(F.col("_n") > 0)
    return expand_multiplicity(per, "_n", chunk_rows).select(*cols, "reason")


def expand_multiplicity(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times.

    Rows are split into chunks of at most ``chunk_rows`` repeats and the
    chunks are redistributed by a hash of row and chunk before they are
    exploded, so no single task expands a huge group.
    """
    c = F.col(count_col)
    n_chunks = F.ceil(c / F.lit(chunk_rows)).cast("int")
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    chunked = chunked.withColumn("_in_chunk", F.least(F.lit(chunk_rows).cast(LongType()), c - F.col("_chunk") * F.lit(chunk_rows)))
    spread = chunked.repartition(F.xxhash64(*[F.col(x) for x in df.columns], F.col("_chunk")))
    out = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast(LongType()), F.col("_in_chunk"))))
    return out.drop("_chunk", "_in_chunk", "_i", count_col)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)`` for each named DataFrame, as one union."""
    parts = [df.agg(F.count(F.lit(1)).cast(LongType()).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
