"""The merchant-category dimension: snapshot, CSV and JDBC readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task; a larger one is shuffle-joined.
DIMENSION_BROADCAST_ROWS = 2_000_000


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def category_columns(dimension: DataFrame, join_column: str = "MCC") -> DataFrame:
    """The columns of a dimension that enrichment uses: the join column, ``Category``,
    ``Description`` and ``row_id``.

    A table without ``Category`` or ``Description`` gives nulls, one without ``row_id`` a hash of the
    row in its place.  Raises ``ValueError`` if the table lacks the join column.
    """
    if join_column not in dimension.columns:
        raise ValueError(f"the dimension has no column {join_column!r}, only {dimension.columns}")
    instead = {"Category": F.lit(None).cast("string"), "Description": F.lit(None).cast("string"),
               "row_id": F.xxhash64(*dimension.columns)}
    return dimension.select(join_column, *[F.col(c) if c in dimension.columns else other.alias(c)
                                           for c, other in instead.items()])


def category_snapshot(dimension: DataFrame, key: str = "MCC", order: str = "row_id") -> DataFrame:
    """One row per code: when a code repeats, the row with the smallest ``order`` wins whole.

    Joining any table to the result on ``key`` never multiplies its rows.
    """
    others = [c for c in dimension.columns if c != key]
    return (dimension.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("w"))
            .select(key, *[F.col(f"w.{c}").alias(c) for c in others]))


def snapshot_once(dimension: DataFrame, key: str = "MCC", order: str = "row_id"):
    """Snapshot the dimension for one run: deduplicate, cut lineage with a checkpoint so every
    later read sees the same rows, and count it so the caller can size the join.

    Returns ``(snapshot, rows)``.
    """
    snap = category_snapshot(dimension, key, order).checkpoint(eager=True)
    return snap, snap.count()


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header, double-quoted where needed, nulls as empty fields."""
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_dimension(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a dimension CSV with a header and inferred column types; white space is kept and
    empty fields are null.

    Quoted fields may hold line breaks, for which one task must read a file from its start.  Without
    ``line_breaks`` every line is a row, and a large file is read by many tasks.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table over JDBC, columns discovered from the database.

    The connection is opened while the schema is resolved, so an unreachable database fails here,
    before any other work.  Large tables pass a numeric ``partition_column`` with bounds to be
    read by several tasks in parallel.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
