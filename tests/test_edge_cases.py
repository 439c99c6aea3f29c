"""Edge cases of decoding, money parsing and rule tests, on small rows built here.

All messages, profiles and rules below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from ruleweave.functions.columns import parse_amount, route_key
from ruleweave.functions.json_values import classify_payload
from ruleweave.operators import matching
from ruleweave.operators.decode import message_records, parse_messages
from ruleweave.operators.enrich import enrich
from ruleweave.plans.decision_job import decide, prepare
from ruleweave.sources import rules as R


@pytest.mark.parametrize("payload,shape", [
    (None, "blank"), (b"", "blank"), (b" \t\n\r\x0b\x0c", "blank"), (" 　".encode(), "blank"),
    (b'""', "scalar"), (b"42", "scalar"), (b'"x"', "scalar"), (b"true", "scalar"), (b"null", "scalar"),
    (b'"{\\"a\\": 1}"', "scalar"), (b"NaN", "scalar"),
    (b"{bad", "malformed"), (b"{'a':1}", "malformed"), (b'{"a":1} x', "malformed"), (b"[1,]", "malformed"),
    (b'{"a": 1', "malformed"), (b"nope", "malformed"),
    (b"{}", "object"), (b' \n{"a": NaN, "a": 2}\t', "object"),
    (b"[]", "empty_array"), (b'[1, {"User": 5}, null, [2]]', "array"),
])
def test_payload_shapes(payload, shape):
    assert classify_payload(payload)[0] == shape


def test_records_keep_order_and_last_repeated_key():
    shape, recs = classify_payload(b'[{"a": 1, "a": 2}, 7, {"Zip": NaN}]')
    assert shape == "array"
    assert [r["is_object"] for r in recs] == [True, False, True]
    assert json.loads(recs[0]["record"]) == {"a": 2}
    assert recs[0]["fields"]["a"]["num"] == 2.0
    assert recs[2]["record"] == '{"Zip": NaN}'


def test_parse_amount_and_route_key(spark):
    cases = {"$-99.00": -99.0, "134.09": 34.09, "$5.00 ": 5.0, "$1,200.00": None, "-$5.00": None,
             " $5.00 ": None, "USD 5.00": None, "": None, None: None, "$1_000": None, "$1e3": 1000.0}
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.v for r in df.select("a", parse_amount("a").alias("v")).collect()}
    assert got == cases
    nan = spark.createDataFrame([("$nan",), ("$-NaN",), ("$ +nan ",)], "a string").select(parse_amount("a").alias("v"))
    assert all(r.v != r.v for r in nan.collect())
    lines = spark.createDataFrame([("Error, Empty input",), (" None , x",), ("nocomma ",)], "l string")
    assert [r.k for r in lines.select(route_key("l").alias("k")).collect()] == ["Error", "None", "nocomma"]


RULES = {"businessRules": [
    {"ruleName": "amount", "triggerEvent": "T", "conditions": [{"Amount": {"operator": ">=", "value": 100}}],
     "action": {"message": "big"}},
    {"ruleName": "segment", "triggerEvent": "T", "conditions": [],
     "customerProfile": [{"Segment": {"operator": "==", "value": "Gold"}},
                         {"hasInstallmentCard": {"operator": "==", "value": True}}],
     "action": {"message": "gold"}},
    {"ruleName": "float skipped", "triggerEvent": "U", "conditions": [{"Amount": {"operator": ">=", "value": 99.5}}],
     "action": {}},
    {"ruleName": "not equal", "triggerEvent": "T", "customerProfile": [{"Segment": {"operator": "!=", "value": "Gold"}}],
     "action": {"message": "never"}},
    {"ruleName": "no value", "triggerEvent": "T", "conditions": [{"Amount": {"operator": ">="}}],
     "action": {"message": "never"}},
    {"ruleName": "mcc in conditions", "triggerEvent": "T", "conditions": [{"MCC": {"operator": "==", "value": 5411}}],
     "action": {"message": "never unless typed"}},
    {"ruleName": "category none", "triggerEvent": "T", "conditions": [{"Category": {"operator": "==", "value": "None"}}],
     "action": {"message": "only the text None"}},
    {"ruleName": "null list", "triggerEvent": "T", "conditions": None, "action": {"message": "never"}},
]}


@pytest.fixture(scope="module")
def small_ctx(spark):
    rule_sets = spark.createDataFrame(
        [(1, "s", 1, json.dumps(RULES))], "set_id BIGINT, set_name STRING, version INT, document STRING"
    ).withColumn("published_at", F.current_timestamp())
    store = spark.createDataFrame([
        ("User1", '{"Segment": "Gold", "hasInstallmentCard": 1}'),
        ("User2", '{"Segment": "Gold", "hasInstallmentCard": true}'),
        ("User3", '{"Segment": "Gold", "hasInstallmentCard": 2}'),
        ("User4", '{"Segment": "Gold", "hasInstallmentCard": "true"}'),
        ("User5", "[1, 2]"),
        ("User6", '{"Segment": "Gold", "hasInstallmentCard": 1, "Amount": "$500.00"}'),
    ], "key STRING, value STRING")
    dim = spark.createDataFrame([(1, 5411, "Groceries", None), (2, 5411, "GROCERIES", None),
                                 (3, 7000, None, "null category")],
                                "row_id BIGINT, MCC INT, Category STRING, Description STRING")
    return prepare(spark, rule_sets, dim, store, "s")


def _decide(spark, ctx, rows):
    msgs = spark.createDataFrame(
        [("T" if i >= 0 else "U", 0, i if i >= 0 else -i, None, v.encode() if v is not None else None)
         for i, v in rows],
        "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")
    return {(r.topic, r.offset): (r.tag, r.message) for r in decide(ctx, msgs).collect()}


def test_rule_semantics(spark, small_ctx):
    got = _decide(spark, small_ctx, [
        (0, '{"User": 1, "Amount": "$100.00"}'),          # amount rule first
        (1, '{"User": 1, "Amount": "$99.99"}'),           # profile rule: flag 1
        (2, '{"User": 2, "Amount": "134.09"}'),           # 34.09; flag true
        (3, '{"User": 3}'),                               # flag 2 fails
        (4, '{"User": 4}'),                               # flag text fails
        (5, '{"User": 5, "Amount": "$100"}'),             # profile not an object: amount still tested
        (6, '{"User": 6, "Amount": "$500.00"}'),          # Amount in record and profile: absent
        (7, '{"User": "1", "Amount": 500}'),              # JSON number amount fails; string user joins
        (8, '[1, {"User": 99, "Amount": "$150.00"}]'),   # non-object element, then a match
        (9, '{"user": 1, "Amount": "$-5"}'),              # field names are exact
        (10, '   '), (11, '42'), (12, '{bad'), (13, '[]'),
        (-14, '{"Amount": "$1"}'),                        # float literal skipped on topic U
    ])
    assert got[("T", 0)] == ("T", "big")
    assert got[("T", 1)] == ("T", "gold")
    assert got[("T", 2)] == ("T", "gold")
    assert got[("T", 3)] == ("None", "No matching rules found")
    assert got[("T", 4)] == ("None", "No matching rules found")
    assert got[("T", 5)] == ("T", "big")
    assert got[("T", 6)] == ("T", "gold")
    assert got[("T", 7)] == ("T", "gold")
    assert got[("T", 8)] == ("T", "big")
    assert got[("T", 9)] == ("None", "No matching rules found")
    assert got[("T", 10)] == ("Error", "Empty input")
    assert got[("T", 11)] == ("Error", "Invalid input format - expected JSON object or array")
    assert got[("T", 12)] == ("Error", "Unexpected error: malformed JSON")
    assert got[("T", 13)] == ("None", "No matching rules found")
    assert got[("U", 14)] == ("U", "")


def test_dimension_first_row_and_null_category(spark, small_ctx):
    got = _decide(spark, small_ctx, [(0, '{"User": 1, "MCC": 7000}'), (1, '{"User": 1, "MCC": 5411, "Amount": "$1"}')])
    # Rule "category none" needs the text None; a null category never equals it.
    assert got[("T", 0)] == ("T", "gold")
    snap = {r.MCC: r.Category for r in small_ctx.snapshot.collect()}
    assert snap == {5411: "Groceries", 7000: None}


def test_typed_mode_compares_numbers(spark, small_ctx):
    msgs = spark.createDataFrame([("T", 0, 0, None, b'{"MCC": 5411}')],
                                 "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")
    e = enrich(message_records(parse_messages(msgs, keep_text=False)),
               small_ctx.profiles(), small_ctx.snapshot)
    default = {r.rule_idx for r in matching.match_rules(e, small_ctx.rule_set).collect()}
    typed = {r.rule_idx for r in matching.match_rules(e, small_ctx.rule_set, typed=True).collect()}
    assert 5 not in default and 5 in typed


def test_expression_and_join_forms_agree(spark, small_ctx):
    rows = [("T", 0, i, None, json.dumps({"User": u, "Amount": f"${a}.00", "MCC": m}).encode())
            for i, (u, a, m) in enumerate([(1, 150, 5411), (2, 5, 7000), (3, 100, 1), (6, 99, 5411), (9, 0, None)])]
    msgs = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")
    e = enrich(message_records(parse_messages(msgs, keep_text=False)), small_ctx.profiles(), small_ctx.snapshot)
    for typed in (False, True):
        a = {tuple(r) for r in matching.match_by_expression(e, small_ctx.rule_set, typed).collect()}
        b = {tuple(r) for r in matching.match_by_join(e, small_ctx.rule_set, typed).collect()}
        assert a == b and a


def test_invalid_rule_sets_are_refused(spark):
    docs = [(1, "trunc", 1, '{"businessRules": [{"ruleName": "x"'),
            (2, "nullaction", 1, '{"businessRules": [{"triggerEvent": "T", "action": null}]}'),
            (3, "notarray", 1, '{"businessRules": {"a": 1}}'),
            (4, "scalar", 1, '"text"'),
            (5, "missing", 1, '{"rules": []}'),
            (6, "empty", 1, '{"businessRules": []}')]
    rs = spark.createDataFrame(docs, "set_id BIGINT, set_name STRING, version INT, document STRING")
    status = {r.set_name: (r.valid, r.n_rules) for r in R.validate_rule_sets(rs).collect()}
    assert status == {"trunc": (False, None), "nullaction": (False, None), "notarray": (False, None),
                      "scalar": (False, None), "missing": (True, 0), "empty": (True, 0)}
    for name in ("trunc", "nullaction", "notarray", "scalar"):
        with pytest.raises(R.InvalidRuleSet):
            R.load_rule_set(rs, name)
    assert R.load_rule_set(rs, "missing").rules == ()


def test_literal_kinds_and_lint(spark):
    doc = {"businessRules": [{"triggerEvent": "T", "conditions": [
        {"a": {"operator": ">=", "value": 100}, "b": {"operator": ">=", "value": 100.0}},
        {"c": {"operator": "==", "value": "100"}}, {"d": {"operator": "==", "value": True}},
        {"e": {"operator": "==", "value": None}}, {"f": {"operator": "==", "value": [1]}},
        {"g": {"operator": "=="}}, {"MCC": {"operator": "!=", "value": 1}}], "customerProfile": "x"}]}
    rs = spark.createDataFrame([(1, "k", 1, json.dumps(doc))],
                               "set_id BIGINT, set_name STRING, version INT, document STRING")
    kinds = {r.field: r.literal_kind for r in R.rule_predicates(rs).collect()}
    assert kinds == {"a": "integer", "b": "float", "c": "string", "d": "boolean", "e": "null",
                     "f": "array", "g": "missing", "MCC": "integer"}
    cat = R.rule_catalog(rs).first()
    assert (cat.n_conditions, cat.n_profile, cat.profile_ok) == (7, None, False)
    warnings = {(r.field, r.warning) for r in R.rule_set_lint(rs).collect()}
    assert warnings == {("b", "float_ignored"), ("e", "skipped_literal"), ("f", "skipped_literal"),
                        ("g", "missing_value"), ("MCC", "unsupported_operator"),
                        ("MCC", "numeric_on_number")}
