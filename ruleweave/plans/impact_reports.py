"""Reviews of a change before it goes live: which decisions would a new rule set or profile alter?"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruleweave.functions.columns import NO_MATCH, format_decision
from ruleweave.functions.json_values import decode_object
from ruleweave.operators.decode import message_records, parse_messages, spread
from ruleweave.operators.enrich import CATEGORY_FIELDS, attach_categories, lookup_categories, with_profile_key
from ruleweave.operators.matching import Operands, match_rules
from ruleweave.operators.skew import FULL_VALUE_BROADCAST_ROWS, lookup_join
from ruleweave.plans.decision_job import (MESSAGE_KEY, RULE_SLOTS, DecisionContext, enriched_records, matches,
                                          prepare, ruled_messages)
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.tables import Tables
from ruleweave.session import work_path
from ruleweave.sources.rules import InvalidRuleSet, RuleSet, active_rules_frame, load_rule_set


def with_line(df: DataFrame, rules: DataFrame, rule: str, line: str) -> DataFrame:
    """Add the decision line of the rule whose position is in the column ``rule``; null: no match."""
    texts = rules.select(F.col("rule_idx").alias(rule), format_decision(
        F.col("trigger_event"), F.coalesce("rule_message", F.lit(""))).alias(line))
    return (df.join(F.broadcast(texts), rule, "left")
            .withColumn(line, F.coalesce(line, F.lit(", ".join(NO_MATCH)))))


def compare_rule_sets(ctx: DecisionContext, before: RuleSet, messages: DataFrame) -> DataFrame:
    """Messages whose decision line under ``before`` differs from that under the context's rules.

    Both sets are matched in one pass, as one set with the new rules after the old ones.  Messages
    that match neither have the same line under both.
    """
    after = ctx.rule_set
    n = len(before.rules)
    both = replace(after, rules=before.rules + tuple(replace(r, rule_idx=r.rule_idx + n) for r in after.rules))
    joint = replace(ctx, rule_set=both, rules=active_rules_frame(messages.sparkSession, both))
    _, enriched = enriched_records(joint, ruled_messages(joint, messages))
    found = F.struct("record_idx", "rule_idx")
    first = matches(joint, enriched).groupBy(*MESSAGE_KEY).agg(
        F.min(F.when(F.col("rule_idx") < n, found))["rule_idx"].alias("old"),
        F.min(F.when(F.col("rule_idx") >= n, found))["rule_idx"].alias("new"))
    lines = with_line(with_line(first, joint.rules, "old", "line_before"), joint.rules, "new", "line_after")
    return lines.where("line_before <> line_after").select(
        *MESSAGE_KEY, "line_before", "line_after", F.col("old").alias("rule_before"),
        (F.col("new") - n).cast("int").alias("rule_after"))


def rule_release_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions that change between the active rule set's previous version and its newest one.

    Both versions are validated before any message is read.
    """
    t = Tables(spark, folder)
    versions = [r.version for r in t.rule_sets.where("set_name = 'core'").select("version").distinct()
                .orderBy(F.desc("version")).limit(2).collect()]
    if len(versions) < 2:
        raise InvalidRuleSet("the rule set has no previous version to compare with")
    before = load_rule_set(t.rule_sets, "core", versions[1])
    ctx = prepare(spark, t.rule_sets, t.merchant_categories, t.profile_store, "core", versions[0])
    return compare_rule_sets(ctx, before, t.topic_messages)


def as_rules_see_it(df: DataFrame, ctx: DecisionContext, fields: str) -> DataFrame:
    """Add ``view``: all that the rules can tell about the record or profile whose fields are in the column ``fields``.

    The view lists which tested fields there are and which tests they pass, first alone and then with the category of
    their own code.  Equal views lead to equal decisions, so that a few views, whose number depends on the rules
    only, stand for any number of records or profiles.  The view of no fields at all (null) is empty.
    """
    alone = lookup_categories(df.withColumn("rec", F.col(fields)), ctx.snapshot, ctx.snapshot_rows, join_column=ctx.join_column)
    alone = alone.withColumn("prof", F.lit(None).cast(df.schema[fields].dataType))
    ops = Operands(ctx.rule_set)
    tests = list(dict.fromkeys(p for r in ctx.rule_set.rules for p in r.predicates))

    def bits(found) -> Column:    # one expression for all tests, so that the generated code doesn't grow with the rules
        marks = F.transform(F.array(*found).cast("array<boolean>"), lambda x: F.when(x, "1").otherwise("0"))
        return F.concat(F.lit("+"), F.array_join(marks, ""))
    there = F.concat(*[F.when(F.map_contains_key("rec", F.lit(f)), "1").otherwise("0") for f in sorted(ctx.profile_fields())])
    seen = ops.add(alone.withColumn("dim_on", F.lit(False))).withColumn("_view", F.concat(there, bits(map(ops.holds, tests))))
    seen = ops.add(ops.drop(seen).withColumn("dim_on", F.lit(True)))
    of_category = bits([ops.holds(p) for p in tests if p.field in CATEGORY_FIELDS])
    return seen.select(*df.columns, F.when(F.col("rec").isNotNull(), F.concat("_view", of_category)).otherwise("").alias("view"))


def viewed_profiles(rows: DataFrame, ctx: DecisionContext) -> DataFrame:
    """Replace the profile text ``value`` by ``profile``: its ``view`` and ``fields``.  Texts that aren't JSON
    objects are no profile."""
    names = [c for c in rows.columns if c != "value"]
    decoded = (rows.select(*names, decode_object(F.col("value"), ctx.profile_fields()).alias("d"))
               .select(*names, F.when(F.col("d.kind") == "object", F.col("d.fields")).alias("fields")))
    return as_rules_see_it(decoded, ctx, "fields").select(*names, F.struct("view", "fields").alias("profile"))


def changed_profiles(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Each update with the ``view`` of the profile before and after it, where the rules can tell them apart.

    The write before is looked for within the update's own day, then among the last writes of
    earlier days, so that no task orders all writes of a busy key.
    """
    rows = updates.withColumn("day", F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)))
    within = Window.partitionBy("key", "day").orderBy("updated_at", "update_id")
    last = rows.groupBy("key", "day").agg(F.max_by("view", F.struct("updated_at", "update_id")).alias("last"))
    earlier = last.select("key", "day", F.lag("last").over(Window.partitionBy("key").orderBy("day")).alias("earlier"))
    return (rows.withColumn("same_day", F.lag("view").over(within)).join(earlier, ["key", "day"])
            .join(store.withColumnRenamed("view", "stored"), "key", "left")
            .select("update_id", "key", F.coalesce("same_day", "earlier", "stored", F.lit("")).alias("old"),
                    F.col("view").alias("new"))
            .where("old <> new"))


def first_rules(ctx: DecisionContext, records: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each ``topic`` and view ``seen`` of its records, ``rules``: the first rule that such records match under
    each view of ``profiles``.  Records that match under none are left out.

    One record and one profile are tried for each pair of views.
    """
    kinds = records.groupBy("topic", "seen").agg(F.first("rec").alias("rec"))
    pairs = kinds.crossJoin(F.broadcast(profiles)).select(
        "topic", *[F.lit(0).alias(c) for c in ("partition", "offset", "record_idx")], "seen", "rec", "view",
        F.col("fields").alias("prof_fields"), F.col("fields").isNotNull().alias("found"))
    enriched = attach_categories(pairs, ctx.snapshot, True, ctx.snapshot_rows, ctx.join_column)
    return (match_rules(enriched, ctx.rule_set, carry=("seen", "view"))
            .groupBy("topic", "seen", "view").agg(F.min("rule_idx").alias("rule"))
            .groupBy("topic", "seen").agg(F.map_from_entries(F.collect_list(F.struct("view", "rule"))).alias("rules")))


def message_outcomes(ctx: DecisionContext, messages: DataFrame, keys: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many messages (``n``) of each ``key`` are decided alike under all of its views.

    ``keys`` has each key's views to be tried and its stored view, ``profiles`` the fields for each view.  ``outcome``
    is the deciding rule under each tried view, in their order.  Messages that no view changes are left out.
    """
    spark = messages.sparkSession
    parsed = parse_messages(ruled_messages(ctx, messages), keep_text=False, keep_fields=ctx.fields())
    path = work_path(spark, "viewed-records")
    (as_rules_see_it(with_profile_key(message_records(parsed)), ctx, "rec").withColumnRenamed("view", "seen")
     .select(*MESSAGE_KEY, "record_idx", "profile_key", "seen", "rec").write.parquet(path))
    records = spark.read.parquet(path)
    # Views are numbered, the empty one first, so that a record finds its rule under a view by position.
    views = F.broadcast(profiles.agg(F.array_distinct(F.concat(F.array(F.lit("")), F.collect_set("view"))).alias("views")).checkpoint())

    def number(view: Column) -> Column:
        return F.array_position("views", view).cast("int") - 1
    rules = (first_rules(ctx, records, profiles).crossJoin(views)
             .select("topic", "seen", F.transform("views", lambda v: F.col("rules")[v]).alias("rules")).checkpoint())
    keys = keys.crossJoin(views).select(F.col("key").alias("_pkey"), F.transform("tried", number).alias("tried"),
                                        number(F.col("stored")).alias("stored")).checkpoint()

    able = records.drop("rec").join(F.broadcast(rules.select("topic", "seen")), ["topic", "seen"], "left_semi")
    known = lookup_join(able, keys, "profile_key", "_pkey",
                        right_rows=keys.count(), broadcast_rows=FULL_VALUE_BROADCAST_ROWS)

    def place(view: Column) -> Column:    # one number, ordered by record and rule
        return F.col("record_idx").cast("long") * F.lit(RULE_SLOTS) + F.get("rules", view)
    placed = known.join(F.broadcast(rules), ["topic", "seen"]).select(
        *MESSAGE_KEY, "profile_key", F.transform(F.coalesce("tried", F.array().cast("array<int>")), place).alias("firsts"),
        place(F.coalesce("stored", F.lit(0))).alias("stored"))
    merged = F.reduce("all", F.get("all", F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: F.least(x, y)))
    by_key = (placed.where(F.col("stored").isNotNull() | F.exists("firsts", lambda x: x.isNotNull()))
              .groupBy(*MESSAGE_KEY, "profile_key").agg(F.collect_list("firsts").alias("all"), F.min("stored").alias("stored"))
              .select(*MESSAGE_KEY, F.struct("profile_key", merged.alias("firsts"), "stored").alias("k")))

    # The best match of other customers' records is one of the message's two best.
    found = by_key.groupBy(*MESSAGE_KEY).agg(F.collect_list("k").alias("keys"))
    best = F.slice(F.array_sort(F.transform(F.filter("keys", lambda k: k["stored"].isNotNull()),
                                            lambda k: F.struct(k["stored"], k["profile_key"]))), 1, 2)
    each = found.select(best.alias("best"), F.explode("keys").alias("k")).select(
        F.col("k.profile_key").alias("key"), "k.firsts",
        F.get(F.filter("best", lambda b: ~b["profile_key"].eqNullSafe(F.col("k.profile_key"))), F.lit(0))["stored"].alias("others"))
    outcome = F.transform("firsts", lambda x: (F.least(x, F.col("others")) % F.lit(RULE_SLOTS)).cast("int"))
    return (each.select("key", outcome.alias("outcome")).where(F.size(F.array_distinct("outcome")) > 1)
            .groupBy("key", "outcome").agg(F.count(F.lit(1)).alias("n")))


def profile_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each logged profile change, the decision lines that differ before and after it, with the
    number of messages that change so.

    Every change is tried on all messages, all other customers keeping their stored profiles.  A
    message's decision is the first match among the changed customer's records and the others'.  A customer's
    messages are first counted by their decisions under all of the customer's profiles, so that many changes
    of a busy customer don't meet each of the messages.
    """
    t, ctx = context(spark, folder)
    store = viewed_profiles(spread(t.profile_store.select("key", "value")), ctx).checkpoint()
    updates = t.profile_updates.select("update_id", "key", "updated_at", "value")
    # A given number of parts isn't reduced, so that all cores decode the profiles.
    parts = max(spark.sparkContext.defaultParallelism, updates.rdd.getNumPartitions())
    updates = updates.repartition(parts, "update_id").dropDuplicates(["update_id"])
    # Written, so that each profile is decoded once; changes are then found among views, without the profiles' fields.
    path = work_path(spark, "viewed-updates")
    viewed_profiles(updates, ctx).write.parquet(path)
    viewed = spark.read.parquet(path)
    changes = changed_profiles(store.select("key", "profile.view"),
                               viewed.select("update_id", "key", "updated_at", "profile.view")).checkpoint()

    changed = changes.select("key", F.explode(F.array("old", "new")).alias("view"))
    keys = (changed.select("key", "view", F.lit(None).cast("string").alias("stored"))
            .union(store.select("key", F.lit(None).cast("string"), "profile.view"))
            .groupBy("key").agg(F.sort_array(F.collect_set("view")).alias("tried"), F.max("stored").alias("stored")).checkpoint())
    none = spark.range(1).select(F.lit("").alias("view"), F.lit(None).cast(store.schema["profile"].dataType["fields"].dataType)
                                 .alias("fields"))
    profiles = (viewed.select("profile.*").union(store.select("profile.*")).union(none)
                .groupBy("view").agg(F.first("fields").alias("fields")).checkpoint())
    outcomes = message_outcomes(ctx, t.topic_messages, keys, profiles)

    pairs = changes.select("key", F.col("old").alias("before"), F.col("new").alias("after"), "update_id")

    def rule(view: str) -> Column:
        return F.get("outcome", F.col(view) - 1)
    at = [F.array_position("tried", F.col(c)).cast("int").alias(f"{c}_at") for c in ("before", "after")]
    counts = (outcomes.join(pairs.drop("update_id").distinct().join(keys, "key").select("key", "before", "after", *at), "key")
              .select("key", "before", "after", rule("before_at").alias("old"), rule("after_at").alias("new"), "n")
              .where(~F.col("old").eqNullSafe(F.col("new")))
              .groupBy("key", "before", "after", "old", "new").agg(F.sum("n").alias("n")))
    lines = with_line(with_line(counts, ctx.rules, "old", "line_before"), ctx.rules, "new", "line_after")
    return (lines.where("line_before <> line_after").join(pairs, ["key", "before", "after"])
            .groupBy("update_id", "key", "line_before", "line_after").agg(F.sum("n").alias("messages")))
