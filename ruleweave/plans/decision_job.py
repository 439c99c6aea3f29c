"""The decision job: every message gets exactly one decision.

Order of work, as one Spark plan:

1. validate and collect the active rule set (fails before any message is read);
2. snapshot the category dimension once, when first needed (checkpointed, counted, broadcast when small);
3. decode each payload once, keeping only the fields rules test plus ``User`` and ``MCC``;
4. one row per record (``posexplode_outer``: messages without records keep one row);
5. profile lookup (broadcast when the store is small, hot-key split otherwise) and the category
   lookup (broadcast);
6. the first matching rule of each record, as one ``CASE`` chain per topic;
7. one aggregation per message picks the least (record, rule) pair, combined map-side.

With a small profile store the only shuffle is step 7, over one small row per message.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.columns import EMPTY_INPUT, INVALID_SHAPE, MALFORMED, NO_MATCH, format_decision
from ruleweave.operators.decode import message_records, parse_messages
from ruleweave.operators.enrich import RECORD_KEY, attach_categories, enrich, with_profile_key
from ruleweave.operators.matching import (EXPRESSION_FORM_MAX_RULES, Operands, first_matched_rule,
                                          match_by_join, match_rules, matched_rules, with_rule_actions)
from ruleweave.operators.skew import FULL_VALUE_BROADCAST_ROWS, LOOKUP_BROADCAST_ROWS, hot_profile_keys
from ruleweave.session import work_path
from ruleweave.sources.dimension import category_columns, snapshot_once
from ruleweave.sources.profiles import profile_objects
from ruleweave.sources.rules import RuleSet, active_rules_frame, load_rule_set

MESSAGE_KEY = ["topic", "partition", "offset"]
DECISION_COLUMNS = ["topic", "partition", "offset", "tag", "message", "line"]
# Rule positions are packed below this bound next to record positions.
RULE_SLOTS = 1 << 31


@dataclass
class DecisionContext:
    """Everything fixed for one run: rules, the dimension snapshot and the profile source.

    The dimension is read and the profiles are counted when a query first needs them, once a run.
    """
    rule_set: RuleSet
    rules: DataFrame
    dimension: DataFrame
    profile_store: DataFrame
    join_column: str = "MCC"

    @cached_property
    def _snapshot(self) -> tuple[DataFrame, int]:
        return snapshot_once(self.dimension, self.join_column)

    @property
    def snapshot(self) -> DataFrame:
        return self._snapshot[0]

    @property
    def snapshot_rows(self) -> int:
        return self._snapshot[1]

    @cached_property
    def profile_rows(self) -> int:
        return self.profile_store.count()

    def with_store(self, store: DataFrame) -> DecisionContext:
        """The same run, dimension included, with another profile store."""
        other = replace(self, profile_store=store)
        other._snapshot = self._snapshot
        return other

    def fields(self) -> frozenset:
        return self.rule_set.fields() | {"User", self.join_column}

    def profile_fields(self) -> frozenset:
        return self.rule_set.fields() | {self.join_column}

    def profiles(self, keep_fields=None) -> DataFrame:
        return profile_objects(self.profile_store, keep_fields)

    def hot_keys(self, messages: DataFrame, keep_value: bool = False) -> list:
        """Hot profile keys, only needed when the store is too large to broadcast."""
        limit = FULL_VALUE_BROADCAST_ROWS if keep_value else LOOKUP_BROADCAST_ROWS
        if self.profile_rows <= limit or messages.isStreaming:
            return []
        return hot_profile_keys(messages)


def prepare(spark: SparkSession, rule_sets: DataFrame, dimension: DataFrame,
            profile_store: DataFrame, set_name: str = "core",
            version: int | None = None, join_column: str = "MCC") -> DecisionContext:
    """Validate and read the rule set; raises on an invalid one and on a dimension without the join
    column."""
    categories = category_columns(dimension, join_column)
    rule_set = load_rule_set(rule_sets, set_name, version)
    return DecisionContext(rule_set, active_rules_frame(spark, rule_set), categories, profile_store, join_column)


def ruled_messages(ctx: DecisionContext, messages: DataFrame) -> DataFrame:
    """Messages of the topics that some rule is for: no others can match, so none is decoded."""
    return messages.where(F.col("topic").isin(*ctx.rule_set.topics()))


def enriched_records(ctx: DecisionContext, messages: DataFrame, atomic: bool = True,
                     keep_text: bool = False, all_fields: bool = False,
                     keep_value: bool = False):
    """``(parsed, enriched)``: decoded messages and their enriched records.

    By default only the fields rules test (and ``User``, ``MCC``) are decoded and the profile
    value text is not carried; reports that show records or profile values ask for them.
    """
    fields = None if all_fields else ctx.fields()
    parsed = parse_messages(messages, keep_text=keep_text, keep_fields=fields)
    records = message_records(parsed)
    enriched = enrich(records, ctx.profiles(None if all_fields else ctx.profile_fields()),
                      ctx.snapshot, atomic=atomic, profile_rows=ctx.profile_rows,
                      snapshot_rows=ctx.snapshot_rows, keep_value=keep_value,
                      hot=ctx.hot_keys(messages, keep_value), join_column=ctx.join_column)
    return parsed, enriched


def matches(ctx: DecisionContext, enriched: DataFrame, typed: bool = False,
            form: str | None = None, carry=()) -> DataFrame:
    """Every matching (record, rule) pair with its ``tag`` and ``message``."""
    return with_rule_actions(match_rules(enriched, ctx.rule_set, typed, form, carry), ctx.rules)


def decide(ctx: DecisionContext, messages: DataFrame, atomic: bool = True,
           typed: bool = False, with_payload: bool = True, with_timestamp: bool = False,
           profile_lookup=None) -> DataFrame:
    """One decision row per message: ``topic, partition, offset, tag, message, line`` and, for
    blank, scalar and malformed messages, the ``payload`` text.

    ``profile_lookup`` replaces the profile lookup: a function from records (with
    ``profile_key`` and ``timestamp``) to the same records with ``prof_fields`` and ``found``.
    """
    fields = ctx.fields()
    parsed = parse_messages(messages, keep_text=False, keep_fields=fields)
    keep = ["topic", "partition", "offset", "shape"] + (["timestamp"] if with_timestamp else [])
    row_cols = keep + (["timestamp"] if profile_lookup is not None and not with_timestamp else [])
    payload = F.when(F.col("shape").isin("malformed", "scalar", "blank"), F.col("value").cast("string"))
    rows = parsed.select(*row_cols, payload.alias("payload"),
                         F.posexplode_outer("records").alias("record_idx", "r"))
    rows = rows.select(*row_cols, "payload", F.col("record_idx").cast("int").alias("record_idx"),
                       F.col("r.fields").alias("rec"))
    if profile_lookup is None:
        enriched = enrich(rows, ctx.profiles(ctx.profile_fields()), ctx.snapshot, atomic=atomic,
                          profile_rows=ctx.profile_rows, snapshot_rows=ctx.snapshot_rows,
                          keep_value=False, hot=ctx.hot_keys(messages), join_column=ctx.join_column)
    else:
        enriched = attach_categories(profile_lookup(with_profile_key(rows)), ctx.snapshot,
                                     atomic, ctx.snapshot_rows, ctx.join_column)
    decodable = F.col("shape").isin("object", "array") & F.col("record_idx").isNotNull()
    if len(ctx.rule_set.rules) > EXPRESSION_FORM_MAX_RULES:
        carry = [c for c in [*keep, "payload"] if c not in RECORD_KEY]
        enriched = match_by_join(enriched, ctx.rule_set, typed, carry, keep_all=True)
        first = F.when(decodable, F.col("rule_idx"))
    else:
        ops = Operands(ctx.rule_set, typed)
        enriched = ops.add(enriched)
        first = F.when(decodable, first_matched_rule(ctx.rule_set, ops))
    # (record_idx, rule_idx) packed into one long, so the per-message minimum is a fixed-width
    # hash aggregate; shape and payload are constant per message and ride along as group keys.
    packed = (F.col("record_idx").cast("long") * F.lit(RULE_SLOTS) + first.cast("long"))
    per_message = (enriched.select(*keep, "payload", packed.alias("packed"))
                   .groupBy(*keep, "payload")
                   .agg(F.min("packed").alias("packed"))
                   .withColumn("first_rule", (F.col("packed") % F.lit(RULE_SLOTS)).cast("int")))
    acts = F.broadcast(ctx.rules.select(F.col("rule_idx").alias("_r"), "trigger_event", "rule_message"))
    shape = F.col("shape")
    matched = F.col("_r").isNotNull()
    tag = (F.when(shape == "blank", F.lit(EMPTY_INPUT[0])).when(shape == "scalar", F.lit(INVALID_SHAPE[0]))
           .when(shape == "malformed", F.lit(MALFORMED[0])).when(matched, F.col("trigger_event"))
           .otherwise(F.lit(NO_MATCH[0])))
    msg = (F.when(shape == "blank", F.lit(EMPTY_INPUT[1])).when(shape == "scalar", F.lit(INVALID_SHAPE[1]))
           .when(shape == "malformed", F.lit(MALFORMED[1]))
           .when(matched, F.coalesce(F.col("rule_message"), F.lit("")))
           .otherwise(F.lit(NO_MATCH[1])))
    extra = (["payload"] if with_payload else []) + (["timestamp"] if with_timestamp else [])
    return (per_message.join(acts, F.col("first_rule") == F.col("_r"), "left")
            .select(*MESSAGE_KEY, tag.alias("tag"), msg.alias("message"), *extra)
            .withColumn("line", format_decision("tag", "message"))
            .select(*DECISION_COLUMNS, *extra))


def collect_actions(ctx: DecisionContext, messages: DataFrame) -> DataFrame:
    """All actions of each message, in record order then rule order, duplicates kept; a message
    without a match gets its single error or no-match entry.

    One pass: each record carries the array of rules it matches, and one aggregation per message
    gathers them (a message's list is bounded by its own records times the rules).
    """
    parsed = parse_messages(messages, keep_text=False, keep_fields=ctx.fields())
    keep = ["topic", "partition", "offset", "shape"]
    rows = (parsed.select(*keep, F.posexplode_outer("records").alias("record_idx", "r"))
            .select(*keep, F.col("record_idx").cast("int").alias("record_idx"),
                    F.col("r.fields").alias("rec")))
    enriched = enrich(rows, ctx.profiles(ctx.profile_fields()), ctx.snapshot,
                      profile_rows=ctx.profile_rows, snapshot_rows=ctx.snapshot_rows,
                      keep_value=False, hot=ctx.hot_keys(messages), join_column=ctx.join_column)
    decodable = F.col("shape").isin("object", "array") & F.col("record_idx").isNotNull()
    if len(ctx.rule_set.rules) > EXPRESSION_FORM_MAX_RULES:
        enriched = match_by_join(enriched, ctx.rule_set, carry=["shape"], keep_all=True)
        matched = F.when(decodable & F.col("rule_idx").isNotNull(), F.array("rule_idx"))
    else:
        ops = Operands(ctx.rule_set)
        enriched = ops.add(enriched)
        matched = F.when(decodable, matched_rules(ctx.rule_set, ops))
    per_record = enriched.select(*keep, F.struct("record_idx", matched.alias("m")).alias("x"))
    per_message = per_record.groupBy(*keep).agg(F.sort_array(F.collect_list("x")).alias("l"))
    action_of = F.create_map(*[v for r in ctx.rule_set.rules for v in (
        F.lit(r.rule_idx), F.struct(F.lit(r.trigger).alias("tag"), F.lit(r.message).alias("message")))])
    found = F.flatten(F.transform("l", lambda x: F.coalesce(x.m, F.array().cast("array<int>"))))
    actions = F.transform(found, lambda j: action_of[j]) if ctx.rule_set.rules else F.array()
    single = lambda pair: F.array(F.struct(F.lit(pair[0]).alias("tag"), F.lit(pair[1]).alias("message")))
    shape = F.col("shape")
    out = (F.when(shape == "blank", single(EMPTY_INPUT)).when(shape == "scalar", single(INVALID_SHAPE))
           .when(shape == "malformed", single(MALFORMED))
           .when(F.size(found) > 0, actions).otherwise(single(NO_MATCH)))
    return per_message.select(*MESSAGE_KEY, out.alias("actions"))


def decider(ctx: DecisionContext, atomic: bool = True, typed: bool = False):
    """The decision step as a DataFrame-to-DataFrame function, for ``messages.transform(...)``;
    configured once by topic rules, dimension and profile source."""
    return lambda messages: decide(ctx, messages, atomic=atomic, typed=typed)


def write_decisions(decisions: DataFrame, path: str) -> DataFrame:
    """Write decisions as a table partitioned by topic; returns it read back."""
    decisions.write.mode("overwrite").partitionBy("topic").parquet(path)
    return decisions.sparkSession.read.schema(decisions.schema).parquet(path)  # topics stay text


def run_decision_job(spark: SparkSession, messages: DataFrame, profile_store: DataFrame,
                     dimension: DataFrame, rule_sets: DataFrame, set_name: str = "core",
                     output_path: str | None = None, join_column: str = "MCC") -> DataFrame:
    """Validate, snapshot, decide and write; returns the written decision table.

    ``rule_sets`` may come from a table or from ``read_rule_file``; ``join_column`` is the column that
    the dimension shares with the records or with their profiles.
    """
    ctx = prepare(spark, rule_sets, dimension, profile_store, set_name, join_column=join_column)
    path = output_path or work_path(spark, "decisions")
    return write_decisions(decide(ctx, messages), path)
