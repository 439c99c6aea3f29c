"""Jobs over customer profiles: typed load, change-log upsert and decisions as of message time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ruleweave.functions.json_values import decode_object
from ruleweave.plans.decision_job import DECISION_COLUMNS, decide
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.tables import Tables
from ruleweave.session import work_path
from ruleweave.sources import profiles


# Last write wins per key: latest updated_at, then greatest update_id; store values come first.
PROFILE_UPSERT_SQL = """
WITH writes AS (
  SELECT key, value, updated_at, update_id, 1 AS logged FROM profile_updates
  UNION ALL
  SELECT key, value, NULL, NULL, 0 FROM profile_store)
SELECT key, value, updated_at FROM writes
QUALIFY row_number() OVER (PARTITION BY key
                           ORDER BY logged DESC, updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
"""


def profile_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profiles; values that are not JSON objects are also written to a quarantine."""
    store = Tables(spark, folder).profile_store
    profiles.quarantined_profiles(store).write.mode("overwrite").parquet(
        work_path(spark, "profile-quarantine"))
    return profiles.profile_store_load(store)


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log and write the new snapshot as a profile table; returns the snapshot."""
    t = Tables(spark, folder)
    path = work_path(spark, "profile-table")
    profiles.write_profiles(profiles.latest_profile_values(t.profile_store, t.profile_updates), path)
    return profiles.current_profiles(spark, path).select("key", "value", "updated_at")


def _utc_day(ts):
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def profiles_as_of(probes: DataFrame, store: DataFrame, updates: DataFrame,
                   keep_fields=None) -> DataFrame:
    """The profile value in force for each distinct ``(profile_key, timestamp)`` of ``probes``.

    The latest change-log write for the key at or before the timestamp wins (ties broken by the
    greater ``update_id``; repeated rows are one write); without one, the store value.  Writes
    without a time never count, and one without a value leaves the key without a profile.

    Probes and writes of a key are ordered day by day, so that the busiest customer is spread over many
    tasks.  What held before a day is carried over from the days before it: one row for each day
    of a key, in one pass.  No probe is joined with writes.

    Returns ``(profile_key, timestamp, value, fields)`` for JSON-object values only.
    """
    probed = (probes.filter(F.col("profile_key").isNotNull())
              .groupBy(F.col("profile_key").alias("key"), F.col("timestamp").alias("t"))
              .agg(F.lit(None).cast("bigint").alias("uid"), F.lit(None).cast("struct<value: string>").alias("written")))
    written = updates.filter("updated_at IS NOT NULL").select("key", F.col("updated_at").alias("t"), F.col("update_id").alias("uid"),
                                                              F.struct("value").alias("written"))
    events = probed.unionByName(written).withColumn("day", _utc_day(F.col("t"))).repartition("key", "day")
    # At one time, writes come before the probe.
    running = (Window.partitionBy("key", "day").orderBy("t", F.col("written").isNull(), "uid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (events.withColumn("same_day", F.last("written", ignorenulls=True).over(running))
                .filter(F.col("written").isNull()).select("key", "day", "t", "same_day"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("key", "day")
            .agg(F.max_by("written", F.when(F.col("written").isNotNull(), F.struct("t", "uid"))).alias("last"))
            .select("key", "day", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    base = store.select(F.col("key").alias("sk"), F.col("value").alias("store_value"))
    chosen = (same_day.join(days, ["key", "day"]).join(base, F.col("key") == F.col("sk"), "left")
              .select(F.col("key").alias("profile_key"), F.col("t").alias("timestamp"),
                      F.coalesce("same_day", "earlier", F.struct(F.col("store_value").alias("value")))["value"].alias("value")))
    dec = decode_object(F.col("value"), keep_fields)
    return (chosen.select("*", dec.alias("o")).filter(F.col("o.kind") == "object")
            .select("profile_key", "timestamp", "value", F.col("o.fields").alias("fields")))


def as_of_lookup(store: DataFrame, updates: DataFrame, keep_fields=None):
    """A profile lookup for ``decide`` that uses the profile in force at each record's time.

    The records are checkpointed first, since they feed both the probe list and the join.
    """
    def lookup(records: DataFrame) -> DataFrame:
        recs = records.checkpoint(eager=True)
        asof = profiles_as_of(recs, store, updates, keep_fields)
        found = asof.select("profile_key", "timestamp", F.col("fields").alias("prof_fields"))
        return (recs.join(found, ["profile_key", "timestamp"], "left")
                .withColumn("found", F.col("prof_fields").isNotNull()))
    return lookup


def decisions_profile_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions replayed with the profile in force at each message's own timestamp."""
    t, ctx = context(spark, folder)
    lookup = as_of_lookup(t.profile_store, t.profile_updates, ctx.profile_fields())
    return decide(ctx, t.topic_messages, with_payload=False,
                  profile_lookup=lookup).select(*DECISION_COLUMNS)
