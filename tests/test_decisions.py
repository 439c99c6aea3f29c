"""The Spark jobs against the plain-Python model, on real tables and on the odd copy."""

import json

import duckdb
import pytest

from brute_force import load_model, messages
from table_folders import data_dir
from ruleweave.plans import decision_reports, matching_jobs
from ruleweave.plans.decision_job import collect_actions, decide
from ruleweave.plans.enrichment_jobs import context


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def model_and_messages(folder):
    con = duckdb.connect()
    return load_model(con, folder), messages(con, folder)


def test_decision_job_matches_model(spark, folder, model_and_messages):
    model, msgs = model_and_messages
    got = {(r.topic, r.partition, r.offset): (r.tag, r.message, r.line)
           for r in decision_reports.decision_job(spark, folder).collect()}
    assert len(got) == len(msgs)
    for t, p, o, text in msgs:
        tag, msg = model.decision(t, text)
        assert got[(t, p, o)] == (tag, msg, f"{tag}, {msg}"), (t, p, o, text)


def test_match_rules_matches_model(spark, folder, model_and_messages):
    model, msgs = model_and_messages
    got = {(r.topic, r.partition, r.offset, r.record_idx, r.rule_idx)
           for r in matching_jobs.match_rules(spark, folder).collect()}
    want = {(t, p, o, i, j) for t, p, o, text in msgs for i, j in model.matches(t, text)}
    assert got == want


def test_typed_matches_model(spark, folder, model_and_messages):
    model, msgs = model_and_messages
    got = {(r.topic, r.partition, r.offset, r.record_idx, r.rule_idx)
           for r in matching_jobs.match_rules_typed(spark, folder).collect()}
    want = {(t, p, o, i, j) for t, p, o, text in msgs for i, j in model.matches(t, text, typed=True)}
    assert got == want


def test_independent_enrichment_matches_model(spark, folder, model_and_messages):
    model, msgs = model_and_messages
    got = {(r.topic, r.partition, r.offset, r.record_idx, r.rule_idx, r.in_default)
           for r in decision_reports.atomic_mode_pairs(spark, folder).collect()}
    want = set()
    for t, p, o, text in msgs:
        a, b = set(model.matches(t, text)), set(model.matches(t, text, atomic=False))
        want |= {(t, p, o, i, j, True) for i, j in a - b}
        want |= {(t, p, o, i, j, False) for i, j in b - a}
    assert got == want


def test_bulk_rules_match_model(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    model = load_model(con, folder, "bulk")
    got = {(r.topic, r.partition, r.offset, r.record_idx, r.rule_idx)
           for r in matching_jobs.match_rules_bulk(spark, folder).collect()}
    want = {(t, p, o, i, j) for t, p, o, text in messages(con, folder) for i, j in model.matches(t, text)}
    assert got == want


def test_bulk_decisions_match_model(spark):
    folder = data_dir("odd")
    con = duckdb.connect()
    model = load_model(con, folder, "bulk")
    t, ctx = context(spark, folder, set_name="bulk")
    got = {(r.topic, r.partition, r.offset): (r.tag, r.message) for r in decide(ctx, t.topic_messages).collect()}
    actions = {(r.topic, r.partition, r.offset): [tuple(a) for a in r.actions]
               for r in collect_actions(ctx, t.topic_messages).collect()}
    for t, p, o, text in messages(con, folder):
        assert got[t, p, o] == model.decision(t, text) == actions[t, p, o][0], text
        assert len(actions[t, p, o]) == max(1, len(list(model.matches(t, text))))


def test_modes_differ_where_one_lookup_fails(spark, tmp_path):
    # Rules, profiles and messages are made up for the test.
    rule = lambda topic, field, value: {"triggerEvent": topic, "action": {"message": value},
                                        "conditions": [{field: {"operator": "==", "value": value}}]}
    rules = {"businessRules": [rule("Card", "Category", "Fuel"), rule("Card", "City", "Oslo"), rule("Online", "City", "Oslo")]}
    records = [
        {"User": 1, "MCC": 7, "City": "Oslo"},                          # both lookups succeed
        {"User": 2, "MCC": 7, "City": "Oslo"},                          # no profile
        {"User": 1, "MCC": 8, "Category": "Fuel", "City": "Oslo"},      # unknown code, a category of its own
        {"User": 2, "MCC": 8, "Category": "Fuel"},                      # both lookups fail
        {"MCC": 7},                                                     # no customer
        {"User": None, "MCC": None},
    ]
    payloads = [*map(json.dumps, records), None, "", "{", "[]", json.dumps(records)]
    rows = [(topic, 0, i, None if p is None else p.encode()) for topic in ("Card", "Online") for i, p in enumerate(payloads)]
    tables = {
        "rule_sets": ([(1, "core", 1, json.dumps(rules))], "set_id long, set_name string, version int, document string"),
        "topic_messages": (rows, "topic string, partition int, offset long, value binary"),
        "profile_store": ([("User1", "{}"), ("User2", "[]")], "key string, value string"),
        "merchant_categories": ([(1, 7, "Fuel", "")], "row_id long, MCC int, Category string, Description string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in decision_reports.atomic_mode_pairs(spark, str(tmp_path)).collect()}
    places = [(1, 0), (2, 0), (4, 0), (10, 1), (10, 2), (10, 4)]
    assert got == {("Card", 0, offset, record, 0, False, True) for offset, record in places}
