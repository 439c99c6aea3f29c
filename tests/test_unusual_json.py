"""Valid but unusual JSON passes through; all payloads here are made up for the test."""

import json
import operator
from dataclasses import replace

from ruleweave.functions.json_values import classify_payload, split_file
from ruleweave.operators.matching import match_by_expression, match_by_join, predicate_rows
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.decision_job import decide, enriched_records, write_decisions
from ruleweave.session import work_path
from ruleweave.sources.files import decoded_files, read_landed_files
from ruleweave.sources.rules import active_predicates_frame, load_rule_set
from table_folders import data_dir

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"


def frame(spark, *texts, topic="CreditCardTransaction"):
    return spark.createDataFrame([(topic, 0, i, None, bytearray(t.encode()), None, 0) for i, t in enumerate(texts)], SCHEMA)


def test_long_numbers_and_lone_surrogates(spark):
    assert classify_payload('{"User": ' + "7" * 5000 + "}")[0] == "object"
    shape, records = classify_payload(r'{"Note": "a\ud83d"}')
    assert records[0]["record"] == r'{"Note": "a\ud83d"}' and json.loads(records[0]["record"]) == {"Note": "a\ud83d"}
    t, ctx = context(spark, data_dir("sf0.001"))
    decided = decide(ctx, frame(spark, r'{"Errors?": "\ud83d"}', '{"User": ' + "7" * 5000 + "}")).collect()
    assert [r.tag for r in decided] == ["None", "None"]


def test_only_line_feeds_end_json_lines():
    assert split_file('{"a": "x y\x85z"}\r\n\n{"b": 1}', True)[2] == ['{"a": "x y\x85z"}', '{"b": 1}']


def test_topics_stay_text(spark):
    t, ctx = context(spark, data_dir("sf0.001"))
    decided = write_decisions(decide(ctx, frame(spark, "{}", topic="007")), work_path(spark, "topic-test"))
    assert decided.first().topic == "007"


def test_both_match_forms_take_negative_zero_as_zero(spark):
    rule = {"ruleName": "free", "triggerEvent": "CreditCardTransaction", "customerProfile": [],
            "conditions": [{"Amount": {"operator": "==", "value": 0}}], "action": {"message": "free"}}
    sets = spark.createDataFrame([(1, "zero", 1, json.dumps({"businessRules": [rule]}))],
                                 "set_id long, set_name string, version int, document string")
    rules = load_rule_set(sets, "zero")
    _, ctx = context(spark, data_dir("sf0.001"))
    _, enriched = enriched_records(ctx, frame(spark, '{"Amount": "$-0.00"}', '{"Amount": "$0.00"}', '{"Amount": "$1"}'))
    for match in (match_by_expression, match_by_join):
        assert sorted(r.offset for r in match(enriched, rules).collect()) == [0, 1]


def test_neighbouring_long_ids_differ(spark):
    """All forms of matching tell 64-bit integers apart that are equal as doubles."""
    n = 3527213246127876953
    tests = [("==", n), (">", n), ("<=", n), ("<", 2**63 - 1), ("==", -n), (">=", 2**53)]
    rules = [{"triggerEvent": "CreditCardTransaction", "conditions": [{"Merchant Name": {"operator": op, "value": v}}],
              "action": {"message": "m"}} for op, v in tests]
    sets = spark.createDataFrame([(1, "ids", 1, json.dumps({"businessRules": rules}))],
                                 "set_id long, set_name string, version int, document string")
    rule_set = load_rule_set(sets, "ids")
    _, ctx = context(spark, data_dir("sf0.001"))
    ctx = replace(ctx, rule_set=rule_set)
    values = [n, n + 1, n - 1, -n, 1 - n, 2**63 - 1, 2**63, 10**30, -10**30, 2**53, 2**53 - 1, 1.5, 1e300, 2.0**63, True]
    _, enriched = enriched_records(ctx, frame(spark, *[json.dumps({"Merchant Name": v}) for v in values]))
    holds = {"==": operator.eq, ">": operator.gt, "<=": operator.le, "<": operator.lt, ">=": operator.ge}
    want = sorted((i, j) for i, v in enumerate(values) for j, (op, lit) in enumerate(tests) if holds[op](v, lit))
    for match in (match_by_expression, match_by_join):
        assert sorted((r.offset, r.rule_idx) for r in match(enriched, rule_set, typed=True).collect()) == want
    single = predicate_rows(enriched, active_predicates_frame(spark, rule_set), typed=True).where("result")
    assert sorted((r.offset, r.rule_idx) for r in single.collect()) == want


def test_landed_files_know_their_topic(spark, tmp_path):
    folder = tmp_path / "landing" / "OnlineTransaction" / "day"
    folder.mkdir(parents=True)
    (folder / "batch-1.json").write_text('[{"User": 1}]')
    row = decoded_files(read_landed_files(spark, str(tmp_path / "landing"))).first()
    assert (row.path, row.topic) == ("landing/OnlineTransaction/day/batch-1.json", "OnlineTransaction")
