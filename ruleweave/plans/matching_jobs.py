"""Jobs that test records against rules: pairs, single predicates, lists, matches, mode changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.operators import matching
from ruleweave.operators.decode import message_records, parse_messages
from ruleweave.plans.decision_job import enriched_records, matches, ruled_messages
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.tables import Tables
from ruleweave.sources.rules import active_predicates_frame, load_rule_set

RECORD_KEY = ["topic", "partition", "offset", "record_idx"]
PAIR_KEY = RECORD_KEY + ["rule_idx"]
PREDICATE_OUT = PAIR_KEY + ["scope", "pred_idx", "field", "result"]


def trigger_filter(spark: SparkSession, folder: str) -> DataFrame:
    _, ctx = context(spark, folder)
    recs = message_records(parse_messages(Tables(spark, folder).topic_messages, keep_text=False,
                                          keep_fields=frozenset()))
    return matching.trigger_pairs(recs.select(*RECORD_KEY), ctx.rules).select(*PAIR_KEY)


def _predicate_rows(spark: SparkSession, folder: str, typed: bool = False) -> DataFrame:
    t, ctx = context(spark, folder)
    _, e = enriched_records(ctx, t.topic_messages)
    return matching.predicate_rows(e, active_predicates_frame(spark, ctx.rule_set), typed)


def numeric_predicate(spark: SparkSession, folder: str) -> DataFrame:
    p = _predicate_rows(spark, folder)
    return p.filter(F.col("literal_kind").isin("integer", "boolean")).select(*PREDICATE_OUT)


def boolean_predicate(spark: SparkSession, folder: str) -> DataFrame:
    p = _predicate_rows(spark, folder)
    return p.filter(F.col("literal_kind") == "boolean").select(*PREDICATE_OUT)


def string_predicate(spark: SparkSession, folder: str) -> DataFrame:
    p = _predicate_rows(spark, folder)
    return p.filter(F.col("literal_kind") == "string").select(*PREDICATE_OUT)


def fail_closed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Tested predicates whose field is absent from the enriched record or null there."""
    p = _predicate_rows(spark, folder)
    f = matching.resolve(F.col("field"))
    missing = f.isNull() | (f.kind == "null")
    return (p.filter(F.col("literal_kind").isin("integer", "boolean", "string") & missing)
            .select(*PAIR_KEY, "scope", "pred_idx", "field"))


def _list_pairs(spark: SparkSession, folder: str, scope: str) -> DataFrame:
    t, ctx = context(spark, folder)
    _, e = enriched_records(ctx, t.topic_messages)
    return matching.match_by_expression(e, ctx.rule_set, scopes=(scope,)).select(*PAIR_KEY)


def transaction_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return _list_pairs(spark, folder, "conditions")


def profile_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return _list_pairs(spark, folder, "customerProfile")


def _matches(spark: SparkSession, folder: str, set_name: str = "core", typed: bool = False,
             atomic: bool = True, form: str | None = None) -> DataFrame:
    t, ctx = context(spark, folder, set_name)
    _, e = enriched_records(ctx, ruled_messages(ctx, t.topic_messages), atomic=atomic)
    return matches(ctx, e, typed, form).select(*PAIR_KEY, "tag", "message")


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder)


def match_rules_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder, typed=True)


def match_rules_bulk(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(spark, folder, set_name="bulk")
