"""Thousands of rules that only compare amounts: same matches as testing each, without meeting each."""

import json
import random

from pyspark.sql import functions as F

from ruleweave.operators.matching import Operands, ThresholdIndex, _tested, match_by_expression, match_by_join
from ruleweave.plans.decision_job import enriched_records, prepare
from ruleweave.plans.tables import Tables
from table_folders import data_dir

AMOUNTS = [0, -0.0, 5, 5, 12, 40, 99, 250, 10 ** 17 + 1, 12.5, True, float("inf")]


def made_up_rules(n):
    """Rules with one or two comparisons of ``Amount``, and a few on the profile."""
    rng, rules = random.Random(4), []
    for i in range(n):
        test = lambda ops: {"operator": rng.choice(ops), "value": rng.choice(AMOUNTS)}
        tests = [{"Amount": test([">", ">="])}] * rng.randrange(2) + [{"Amount": test(["<", "<="])}]
        profile = [{"creditScore": {"operator": ">", "value": rng.randrange(300, 850)}}] if i % 5 == 0 else []
        rules.append({"ruleName": f"r{i}", "triggerEvent": rng.choice(["CreditCardTransaction", "OnlineTransaction"]),
                      "conditions": tests, "customerProfile": profile, "action": {"message": f"m{i}"}})
    return json.dumps({"businessRules": rules})


def test_threshold_index_equals_testing_each_rule(spark):
    t = Tables(spark, data_dir("odd"))
    sets = spark.createDataFrame([(1, "amounts", 1, made_up_rules(120))], "set_id long, set_name string, version int, document string")
    ctx = prepare(spark, sets, t.merchant_categories, t.profile_store, "amounts")
    enriched = enriched_records(ctx, t.topic_messages)[1].checkpoint()
    for typed in (False, True):
        pairs = [sorted(map(tuple, match(enriched, ctx.rule_set, typed).collect())) for match in (match_by_join, match_by_expression)]
        assert pairs[0] == pairs[1] and pairs[0]
    kept = match_by_join(enriched, ctx.rule_set, keep_all=True)
    assert kept.where("rule_idx is null").count() == enriched.count()


def test_a_record_meets_only_rules_that_its_amount_allows(spark):
    document = json.dumps({"businessRules": [
        {"triggerEvent": "T", "conditions": [{"Amount": {"operator": ">", "value": i}}], "action": {}} for i in range(3000)]})
    t = Tables(spark, data_dir("odd"))
    sets = spark.createDataFrame([(1, "amounts", 1, document)], "set_id long, set_name string, version int, document string")
    rules = prepare(spark, sets, t.merchant_categories, t.profile_store, "amounts").rule_set
    ops = Operands(rules)
    tested = [(r, _tested(r, False)) for r in rules.rules]
    shape = tuple(x[:4] for x in tested[0][1])
    index = ThresholdIndex({shape: tested}, ops.names)
    amount = F.col("id").cast("double").alias(*ops.names.values())
    found = index.add(spark.range(7).select(F.lit("T").alias("topic"), "id", amount)).select("id", F.size(index.candidates(shape)))
    assert sorted(map(tuple, found.collect())) == [(i, i + 1) for i in range(7)]     # thresholds up to the amount
