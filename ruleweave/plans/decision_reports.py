"""The decision job and the reports built on decisions and matches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.columns import route_key as route_key_col
from ruleweave.operators.decode import message_records, parse_messages
from ruleweave.operators.enrich import CATEGORY_FIELDS, enrich, with_profile_key
from ruleweave.operators.matching import Operands, matched_rules
from ruleweave.plans.decision_job import (DECISION_COLUMNS, DecisionContext, decide, enriched_records, matches, ruled_messages,
                                          write_decisions)
from ruleweave.plans.decision_job import collect_actions as collect_message_actions
from ruleweave.plans.enrichment_jobs import context
from ruleweave.session import work_path
from ruleweave.sources.topics import redelivered_messages

MESSAGE_KEY = ["topic", "partition", "offset"]
PAIR_KEY = ["topic", "partition", "offset", "record_idx", "rule_idx"]
# Destination topics are the route key under this prefix, so they never name an input topic.
DESTINATION_PREFIX = "decisions."


class RefusedDestination(ValueError):
    """A routing configuration would write decisions back into an input topic."""


def decision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the rules, snapshot the dimension, decide every message and write the decision
    table (error payloads beside their decisions); returns the written table."""
    t, ctx = context(spark, folder)
    written = write_decisions(decide(ctx, t.topic_messages), work_path(spark, "decisions"))
    return written.select(*DECISION_COLUMNS)


def _decisions(spark: SparkSession, folder: str, **kw) -> DataFrame:
    t, ctx = context(spark, folder)
    return decide(ctx, t.topic_messages, with_payload=False, **kw)


def first_action(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(spark, folder).select(*MESSAGE_KEY, "tag", "message")


def format_decision(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(spark, folder).select(*MESSAGE_KEY, "line")


def route_key(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(spark, folder).select(*MESSAGE_KEY, route_key_col("line").alias("route_key"))


def route_keys_of(ctx: DecisionContext) -> list[str]:
    """Every route key that a decision can carry: the error and no-match tags and the rule triggers."""
    return ["Error", "None", *sorted(ctx.rule_set.topics())]


def refuse_source_topics(source_topics: list[str], route_keys: list[str], prefix: str = DESTINATION_PREFIX) -> None:
    """Stop a job whose decisions would go back into a topic that it reads."""
    clash = sorted({prefix + k for k in route_keys} & set(source_topics))
    if clash:
        raise RefusedDestination(f"destinations {clash} are source topics")


def route_decisions(decisions: DataFrame, source_topics: list[str], route_keys: list[str],
                    prefix: str = DESTINATION_PREFIX) -> DataFrame:
    """Adds ``route_key`` and ``destination`` (``prefix`` + route key).

    ``route_keys`` are every key a decision can carry (``route_keys_of``).  The configuration is refused, before anything is written, when one of their
    destinations would be a source topic.
    """
    refuse_source_topics(source_topics, route_keys, prefix)
    return (decisions.withColumn("route_key", route_key_col("line"))
            .withColumn("destination", F.concat(F.lit(prefix), F.col("route_key"))))


def routed_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decision lines with their destination topic, written to one folder per destination."""
    t, ctx = context(spark, folder)
    topics = [r.topic for r in t.topic_messages.select("topic").distinct().collect()]
    routed = route_decisions(decide(ctx, t.topic_messages, with_payload=False), topics, route_keys_of(ctx))
    path = work_path(spark, "routed")
    (routed.select("destination", *MESSAGE_KEY, "route_key", "line")
     .write.mode("overwrite").partitionBy("destination").parquet(path))
    return spark.read.parquet(path).select(*MESSAGE_KEY, "route_key", "destination", "line")


def decision_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (_decisions(spark, folder).groupBy("topic", "tag", "message")
            .agg(F.count(F.lit(1)).alias("messages")))


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def decision_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = _decisions(spark, folder, with_timestamp=True)
    return (d.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "tag")
            .agg(F.count(F.lit(1)).alias("messages")))


def _match_frame(spark: SparkSession, folder: str, carry=()):
    t, ctx = context(spark, folder)
    _, e = enriched_records(ctx, ruled_messages(ctx, t.topic_messages))
    return t, ctx, matches(ctx, e, carry=carry)


def collect_actions(spark: SparkSession, folder: str) -> DataFrame:
    t, ctx = context(spark, folder)
    return collect_message_actions(ctx, t.topic_messages)


def no_match_default(spark: SparkSession, folder: str) -> DataFrame:
    d = _decisions(spark, folder)
    none = (F.col("tag") == "None") & (F.col("message") == "No matching rules found")
    return d.filter(none).select(*MESSAGE_KEY, "tag", "message")


def rule_hit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per active rule: matched records, messages it decided, distinct customers reached."""
    _, ctx, m = _match_frame(spark, folder, carry=("profile_key",))
    m = m.checkpoint(eager=True)          # feeds two aggregations; decode the input once
    hits = (m.groupBy("rule_idx")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("profile_key").alias("users")))
    firsts = (m.groupBy(*MESSAGE_KEY)
              .agg(F.min(F.struct("record_idx", "rule_idx")).alias("f"))
              .groupBy(F.col("f.rule_idx").alias("rule_idx"))
              .agg(F.count(F.lit(1)).alias("first_hits")))
    rules = ctx.rules.select("rule_idx", "rule_name", "trigger_event")
    return (rules.join(hits, "rule_idx", "left").join(firsts, "rule_idx", "left")
            .select("rule_idx", "rule_name", "trigger_event",
                    F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("first_hits", F.lit(0)).alias("first_hits"),
                    F.coalesce("users", F.lit(0)).alias("users")))


def offer_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per rule (HyperLogLog++, about 1% relative error),
    merged map-side so each task ships one small sketch per rule."""
    _, _, m = _match_frame(spark, folder, carry=("profile_key",))
    return (m.groupBy("rule_idx")
            .agg(F.approx_count_distinct("profile_key", rsd=0.01).alias("users_est")))


def customer_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The offers that each customer has earned, with how often and when.

    An offer is the text of a message's first action, and goes to the customer of the record that
    earned it.  Redelivered messages don't count again.
    """
    t, _, m = _match_frame(spark, folder, carry=("profile_key", "timestamp"))
    first = F.min(F.struct("record_idx", "rule_idx", "profile_key", F.col("message").alias("offer"), "timestamp"))
    earned = (m.groupBy(*MESSAGE_KEY).agg(first.alias("first")).select(*MESSAGE_KEY, "first.*")
              .where("profile_key is not null and offer <> ''"))
    return (earned.join(redelivered_messages(t.topic_messages), MESSAGE_KEY, "left_anti")
            .groupBy("profile_key", "offer")
            .agg(F.count(F.lit(1)).alias("times"), F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at")))


def atomic_mode_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that match in exactly one of the atomic and independent enrichment modes.

    Both rule views are evaluated on the same enriched row, one after the other, so the input is
    decoded and joined once and no join is needed to compare the two results.  The modes only differ in
    whether rules see the category.  So only rules that test it are tried, and only on records of which
    one lookup succeeded and the other failed.
    """
    t, ctx = context(spark, folder)
    of_category = tuple(r for r in ctx.rule_set.rules if any(p.field in CATEGORY_FIELDS for p in r.predicates))
    ctx = replace(ctx, rule_set=replace(ctx.rule_set, rules=of_category))
    messages = ruled_messages(ctx, t.topic_messages)
    parsed = parse_messages(messages, keep_text=False, keep_fields=ctx.fields())
    e = enrich(message_records(parsed), ctx.profiles(ctx.profile_fields()), ctx.snapshot,
               atomic=False, profile_rows=ctx.profile_rows, snapshot_rows=ctx.snapshot_rows,
               keep_value=False, hot=ctx.hot_keys(messages))
    e = e.filter(F.col("found") != F.col("cat_row_id").isNotNull())
    ops = Operands(ctx.rule_set)
    ind = ops.drop(ops.add(e).withColumn("_ind", matched_rules(ctx.rule_set, ops)))
    found = F.col("found")
    atomic = (ind.withColumn("prof", F.when(found, F.col("prof")))
              .withColumn("dim_on", found)
              .withColumn("Category", F.when(found, F.col("Category")))
              .withColumn("Description", F.when(found, F.col("Description"))))
    both = ops.add(atomic).withColumn("_def", matched_rules(ctx.rule_set, ops))
    return _one_sided(both, "_def", "_ind", "in_default", "in_independent")


def _one_sided(df: DataFrame, a: str, b: str, name_a: str, name_b: str) -> DataFrame:
    """One row per rule in exactly one of the arrays ``a`` and ``b`` (a single explode)."""
    tag = lambda in_a: (lambda x: F.struct(x.alias("rule_idx"), F.lit(in_a).alias(name_a),
                                            F.lit(not in_a).alias(name_b)))
    diff = F.concat(F.transform(F.array_except(a, b), tag(True)),
                    F.transform(F.array_except(b, a), tag(False)))
    return (df.select(*PAIR_KEY[:4], F.explode(diff).alias("d"))
            .select(*PAIR_KEY[:4], "d.rule_idx", f"d.{name_a}", f"d.{name_b}"))


def typed_mode_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that match in exactly one of the default and typed comparison modes, from one pass."""
    t, ctx = context(spark, folder)
    _, e = enriched_records(ctx, t.topic_messages)
    e = e.filter(F.col("topic").isin(*ctx.rule_set.topics()))
    base_ops, typed_ops = Operands(ctx.rule_set, False), Operands(ctx.rule_set, True)
    step = base_ops.drop(base_ops.add(e).withColumn("_def", matched_rules(ctx.rule_set, base_ops)))
    both = typed_ops.add(step).withColumn("_typ", matched_rules(ctx.rule_set, typed_ops))
    return _one_sided(both, "_def", "_typ", "in_default", "in_typed")
