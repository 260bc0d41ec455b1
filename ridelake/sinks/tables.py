"""Writers for the lake's tables.

Tables are Parquet folders.  Overwrites replace rows and schema; the fact is
partitioned by service date and sorted by route inside each date so that a
route-filtered read skips most row groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.lineage import stored


def ensure_namespaces(spark: SparkSession, names: Sequence[str], root: str | None = None) -> None:
    """Create the layer namespaces if they are missing."""
    for n in names:
        loc = f" LOCATION '{root}/{n}.db'" if root else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {n}{loc}")


def overwrite_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows and schema; ``path`` makes it external."""
    w = df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def empty_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> None:
    """Overwrite single partitions of the table at ``path`` with no rows, which
    an overwrite of the partitions present in a result can't do."""
    stored = spark.read.parquet(path)
    nothing = stored.drop(column).limit(0)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        spark.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")


def replace_partitions(df: DataFrame, path: str, column: str, values: DataFrame, cluster_by: Sequence[str],
                       is_stored: bool = False) -> None:
    """Replace the partitions listed in ``values`` (one column, ``column``) with
    the rows of ``df``; listed partitions without rows there end up empty, and
    other partitions keep their files.  ``df`` is stored first, unless it is read
    from files of its own (``is_stored``)."""
    spark = df.sparkSession
    rows = df if is_stored else stored(df, "new-partitions")
    write_clustered(rows, path, [column], cluster_by, dynamic=True)
    old = spark.read.parquet(path).select(column).distinct()
    present = rows.select(column).distinct()
    gone = old.join(values, old[column].eqNullSafe(values[column]), "left_semi")
    gone = gone.join(present, gone[column].eqNullSafe(present[column]), "left_anti")
    empty_partitions(spark, path, column, [r[0] for r in gone.collect()])


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    max_rows_per_file: int | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    table: str | None = None,
    tasks: int | None = None,
) -> None:
    """Write one folder per partition value with files sorted by
    ``cluster_by``.

    Rows are range-partitioned on (partition columns, cluster columns) and
    sorted within tasks, so each task writes a contiguous, sorted slice and
    file names follow the sort order: task number first, then the file
    counter a task adds each time it reaches ``max_rows_per_file``.  A
    large date is spread over several tasks instead of one.  With
    ``dynamic`` only the partitions present in ``df`` are replaced.  With
    ``table`` the folder is also registered under that catalog name.
    ``tasks`` says how many tasks write; otherwise Spark decides.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*partition_by, *cluster_by)]
    laid = df.repartitionByRange(*([tasks] if tasks else []), *keys).sortWithinPartitions(*keys)
    w = laid.write.mode(mode).format("parquet").partitionBy(*partition_by)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if table:
        w.option("path", path).saveAsTable(table)
    else:
        w.save(path)



def even_bounds(df: DataFrame, column: str, parts: int) -> list:
    """Up to ``parts - 1`` values that cut the rows into even ranges of ``column``."""
    ranges = df.where(F.col(column).isNotNull()).select(column).repartitionByRange(parts, column)
    lows = ranges.groupBy(F.spark_partition_id()).agg(F.min(column).alias("low")).collect()
    return sorted({r.low for r in lows})[1:]


def write_grid(df: DataFrame, path: str, grid: Sequence[str], within: str, max_rows_per_file: int) -> None:
    """Store one copy of ``df`` that serves lookups in several columns.

    The ``grid`` columns are cut into even ranges, each cell of the grid is a
    folder, and its files are sorted by ``within``.  With the same number of
    ranges as a cell has files, a lookup in any of the columns reads about the
    same small part of the table.  NULLs lie in the first range.  Files have at
    most ``max_rows_per_file`` rows, and ``path`` must not be what ``df`` reads."""
    if any(as_stored(f).startswith(as_stored(path)) for f in df.inputFiles()):
        raise ValueError(f"{path} is being read; write to another folder")
    files = df.count() / max_rows_per_file
    parts = max(1, int(files ** (1 / (len(grid) + 1)) + 1e-9))
    cell = F.lit(0)
    for column in grid:
        bounds = F.array(*map(F.lit, even_bounds(df, column, parts))) if parts > 1 else F.array()
        value = F.col(column)
        cell = cell * parts + F.size(F.filter(bounds, lambda low: low <= value))
    write_clustered(df.withColumn("_cell", cell), path, ["_cell"], [within], max_rows_per_file=max_rows_per_file)


def as_stored(path: str) -> str:
    """``path`` without its scheme and slashes around it, for comparing places."""
    return "/" + path.split(":", 1)[-1].strip("/") + "/"
