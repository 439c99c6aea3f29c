"""Customer profiles: a key-value store of ``User<id>`` keys and JSON object values.

The store is read as a table ``(key, value)``; its change log ``(update_id, key, value,
updated_at)`` is applied with last-write-wins semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.json_values import decode_object
from ruleweave.session import matching_paths, written_whole

# Parts of a new profile table that are rewritten on their own: enough for some ten million customers.
PROFILE_BUCKETS = 32
PROFILE_TABLE = "key string, value string, updated_at timestamp, update_id bigint"
PROFILE_UPDATES = "update_id bigint, key string, value string, updated_at timestamp"


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def profile_objects(store: DataFrame, keep_fields=None) -> DataFrame:
    """``(key, value, fields)`` for store rows whose value is a JSON object.

    ``keep_fields`` limits the decoded field map to the fields rules test; other values are
    dropped here, as a value that is not a JSON object counts as no profile.
    """
    decoded = decode_object(F.col("value"), keep_fields)
    return (store.select("key", "value", decoded.alias("d"))
            .filter(F.col("d.kind") == "object")
            .select("key", "value", F.col("d.fields").alias("fields")))


def profile_store_load(store: DataFrame) -> DataFrame:
    """Typed profile table: JSON-object check, segment, normalized installment flag, credit score.

    ``valid`` is false for values that are not JSON objects; those rows keep only the key and are
    the quarantine (see ``quarantined_profiles``).
    """
    d = decode_object(F.col("value"), frozenset({"Segment", "hasInstallmentCard", "creditScore"}))
    seg, flag, score = (F.col("d.fields")[k] for k in ("Segment", "hasInstallmentCard", "creditScore"))
    valid = F.coalesce(F.col("d.kind") == "object", F.lit(False))
    return (store.select("key", d.alias("d"))
            .select(
                "key", valid.alias("valid"),
                F.when(valid & (seg.kind == "string"), seg.txt).alias("segment"),
                F.when(valid & flag.kind.isin("integer", "boolean") & flag.num.isin(0.0, 1.0),
                       flag.num.cast("int")).alias("has_installment_card"),
                F.when(valid & (score.kind == "integer"), score.txt.try_cast("bigint"))
                 .alias("credit_score")))


def quarantined_profiles(store: DataFrame) -> DataFrame:
    """Store rows whose value is not a JSON object, with the value kept for repair."""
    d = decode_object(F.col("value"), frozenset())
    return (store.select("key", "value", d.kind.alias("kind"))
              .filter(F.coalesce(F.col("kind") != "object", F.lit(True))))


def latest_profile_values(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change log to the store: one row per key with the winning whole value.

    The winner is the write with the latest ``updated_at``, ties broken by the greater
    ``update_id``; repeated update rows are one write.  Store values count as written before every update,
    unless the store has these two columns, as a profile table has.  A single ``max_by`` aggregation per key
    does the work, so the change log is reduced map-side before it is shuffled.
    """
    known = lambda c, kind: F.col(c) if c in store.columns else F.lit(None).cast(kind).alias(c)
    writes = (updates.select("key", "value", "updated_at", "update_id")
              .unionByName(store.select("key", "value", known("updated_at", "timestamp"), known("update_id", "bigint"))))
    # Store values sort before every update: (false, ...) < (true, ts, id).
    order = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("update_id"))
    return (writes.groupBy("key")
            .agg(F.max_by(F.struct("value", "updated_at", "update_id"), order).alias("w"))
            .select("key", "w.value", "w.updated_at", "w.update_id"))


def bucket_of(buckets: int) -> Column:
    """The part of a profile table of so many parts that holds the row's key."""
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket")


def buckets_in(spark: SparkSession, folder: str, new: int = PROFILE_BUCKETS) -> int:
    """Number of buckets of the profile table in ``folder``, or ``new`` where there is none yet."""
    found = matching_paths(spark, f"{folder}/buckets=*")
    return int(found[0].rsplit("=", 1)[1]) if found else new


def write_profiles(profiles: DataFrame, folder: str, buckets: int = PROFILE_BUCKETS) -> None:
    """Write all rows of some buckets as the newest version of the profile table in ``folder``.

    ``buckets`` is the number of buckets of a new table, which it then keeps.
    """
    spark = profiles.sparkSession
    buckets = buckets_in(spark, folder, buckets)
    table = f"{folder}/buckets={buckets}"
    versions = [int(p.rsplit("=", 1)[1]) for p in matching_paths(spark, f"{table}/version=*")]
    columns = [F.col(c).cast(t).alias(c) if c in profiles.columns else F.lit(None).cast(t).alias(c)
               for c, t in (x.split() for x in PROFILE_TABLE.split(", "))]
    (profiles.select(*columns, bucket_of(buckets)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{table}/version={max(versions, default=0) + 1:09d}"))


def upsert_profiles(updates: DataFrame, folder: str) -> DataFrame:
    """Apply a change log to the profile table in ``folder``; returns the table.

    Only the buckets that hold a changed key are read and written.  Each version is a folder of its own, so
    jobs that still read an older one aren't disturbed.  Applying a change twice changes nothing, and a change
    that arrives late doesn't replace a later one.
    """
    spark = updates.sparkSession
    changed = {r.bucket for r in updates.select(bucket_of(buckets_in(spark, folder))).distinct().collect()}
    if changed:
        write_profiles(latest_profile_values(current_profiles(spark, folder, changed), updates), folder)
    return current_profiles(spark, folder)


def current_profiles(spark: SparkSession, folder: str, buckets: set[int] | None = None) -> DataFrame:
    """Key, value and last write of the table's profiles, or those of some buckets: each bucket as in its
    newest finished version."""
    newest = {}
    finished = set(written_whole(spark, f"{folder}/buckets=*/version=*"))
    for path in matching_paths(spark, f"{folder}/buckets=*/version=*/bucket=*"):     # in the order of versions
        version, bucket = path.rsplit("/bucket=", 1)
        if version in finished and (buckets is None or int(bucket) in buckets):
            newest[bucket] = path
    return spark.read.schema(PROFILE_TABLE).parquet(*newest.values()) if newest else spark.createDataFrame([], PROFILE_TABLE)
