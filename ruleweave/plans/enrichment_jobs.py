"""Jobs that attach profiles and categories to records, and reports on what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.columns import parse_amount, readable
from ruleweave.operators import decode, enrich
from ruleweave.operators.skew import LOOKUP_BROADCAST_ROWS, hot_profile_keys
from ruleweave.plans.decision_job import DecisionContext, enriched_records, prepare
from ruleweave.plans.tables import Tables
from ruleweave.sources.dimension import category_snapshot, snapshot_once
from ruleweave.sources.profiles import profile_objects

RECORD_KEY = ["topic", "partition", "offset", "record_idx"]

# One dimension row per code: the row with the smallest row_id wins whole.
CATEGORY_SNAPSHOT_SQL = """
SELECT MCC, Category, Description, row_id FROM merchant_categories
QUALIFY row_number() OVER (PARTITION BY MCC ORDER BY row_id) = 1
"""

# Reading the dimension back from CSV gives the table itself.
CATEGORY_TABLE_SQL = "SELECT row_id, MCC, Category, Description FROM merchant_categories"


def context(spark: SparkSession, folder: str, set_name: str = "core") -> tuple[Tables, DecisionContext]:
    t = Tables(spark, folder)
    return t, prepare(spark, t.rule_sets, t.merchant_categories, t.profile_store, set_name)


def _records(spark: SparkSession, folder: str, fields=frozenset({"User", "MCC"})):
    t = Tables(spark, folder)
    parsed = decode.parse_messages(t.topic_messages, keep_text=False, keep_fields=fields)
    return t, decode.message_records(parsed)


def profile_key(spark: SparkSession, folder: str) -> DataFrame:
    _, recs = _records(spark, folder, frozenset({"User"}))
    return enrich.with_profile_key(recs).select(*RECORD_KEY, "profile_key")


def profile_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    t, recs = _records(spark, folder, frozenset({"User"}))
    store = t.profile_store
    joined = enrich.lookup_profiles(enrich.with_profile_key(recs), profile_objects(store, frozenset()),
                                    profile_rows=store.count())
    return joined.select(*RECORD_KEY, "profile_key", "found", "profile_value")


def category_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    snap = category_snapshot(Tables(spark, folder).merchant_categories)
    return snap.select("MCC", "Category", "Description", "row_id")


def dimension_left_join(spark: SparkSession, folder: str) -> DataFrame:
    t, recs = _records(spark, folder, frozenset({"MCC"}))
    snap, rows = snapshot_once(t.merchant_categories)
    return (enrich.lookup_categories(recs, snap, rows)
            .select(*RECORD_KEY, "MCC", "Category", "Description", "cat_row_id"))


def _enriched(spark: SparkSession, folder: str, atomic: bool) -> DataFrame:
    _, ctx = context(spark, folder)
    _, e = enriched_records(ctx, Tables(spark, folder).topic_messages, atomic=atomic, keep_value=True)
    return e


def enrich_or_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder, atomic=True).select(*enrich.ENRICH_COLUMNS)


def enrich_independent(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder, atomic=False).select(*enrich.ENRICH_COLUMNS)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, records without a profile, enriched records without a category, and
    records whose ``Amount`` the rules cannot read."""
    t = Tables(spark, folder)
    snap, rows = snapshot_once(t.merchant_categories)
    store = t.profile_store
    profile_rows = store.count()
    # With too many profiles to broadcast, busy customers are found in raw payloads: decoding is the dearest step.
    hot = hot_profile_keys(t.topic_messages) if profile_rows > LOOKUP_BROADCAST_ROWS else []
    parsed = decode.parse_messages(t.topic_messages, keep_text=False,
                                   keep_fields=frozenset({"User", "MCC", "Amount"}))
    amount = F.col("rec")["Amount"]
    unreadable = ~F.coalesce((amount.kind == "string") & readable(parse_amount(amount.txt)), F.lit(False))
    records = decode.message_records(parsed).select("topic", "rec", unreadable.alias("unreadable"))
    e = enrich.enrich(records, profile_objects(store, frozenset()), snap, atomic=True, profile_rows=profile_rows,
                      snapshot_rows=rows, keep_value=False, hot=hot, keep_record=False)
    return (e.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~F.col("enriched"), 1)).alias("no_profile"),
                 F.count(F.when(F.col("enriched") & F.col("Category").isNull(), 1)).alias("no_category"),
                 F.count(F.when(F.col("unreadable"), 1)).alias("unreadable_amount")))


def missing_profile_users(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who send records but have no usable profile.

    Aggregated first per (key, message) and then per key, so a customer with a large share of
    the traffic is spread over many tasks in the first step and only partial counts meet.
    """
    t, recs = _records(spark, folder, frozenset({"User"}))
    store = t.profile_store
    joined = enrich.lookup_profiles(enrich.with_profile_key(recs), profile_objects(store, frozenset()),
                                    profile_rows=store.count(), keep_value=False)
    missing = joined.filter(F.col("profile_key").isNotNull() & ~F.col("found"))
    per_message = (missing.groupBy("profile_key", "topic", "partition", "offset")
                   .agg(F.count(F.lit(1)).alias("n"), F.first("timestamp").alias("ts")))
    return (per_message.groupBy("profile_key")
            .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("messages"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def dimension_miss_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by card rows or topic records that the dimension does not hold at all."""
    t, recs = _records(spark, folder, frozenset({"MCC"}))
    known = F.broadcast(t.merchant_categories.select("MCC").distinct())
    cards = (t.card_transactions.filter(F.col("mcc").isNotNull())
             .groupBy(F.col("mcc").alias("MCC")).agg(F.count(F.lit(1)).alias("card_rows")))
    mcc = F.col("rec")["MCC"]
    topic = (recs.filter(mcc.kind == "integer")
             .select(mcc.txt.try_cast("int").alias("MCC")).filter(F.col("MCC").isNotNull())
             .groupBy("MCC").agg(F.count(F.lit(1)).alias("topic_records")))
    both = cards.join(topic, "MCC", "full_outer").join(known, "MCC", "left_anti")
    return both.select("MCC", F.coalesce("card_rows", F.lit(0)).alias("card_rows"),
                       F.coalesce("topic_records", F.lit(0)).alias("topic_records"))
