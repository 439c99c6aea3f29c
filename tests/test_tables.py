"""Jobs over real and odd tables, each against a plain-Python statement of its result."""

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from brute_force import WS, load_model, messages, parse, profile_key, profile_object
from table_folders import data_dir
from ruleweave.operators.skew import lookup_join
from ruleweave.plans import (card_jobs, decision_reports, enrichment_jobs, message_jobs, profile_jobs,
                             publish_jobs)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def msgs(folder):
    return messages(duckdb.connect(), folder)


def test_shapes_and_guards(spark, folder, msgs):
    want = Counter()
    for t, p, o, text in msgs:
        shape, elements = parse(text)
        want[(t, shape)] += 1
    got = {(r.topic, r.shape): r.messages for r in message_jobs.message_shape_counts(spark, folder).collect()}
    assert got == dict(want)
    blank = {(r.topic, r.partition, r.offset) for r in message_jobs.blank_message_guard(spark, folder).collect()}
    assert blank == {(t, p, o) for t, p, o, text in msgs if parse(text)[0] == "blank"}
    errors = {(r.topic, r.partition, r.offset): r.payload for r in message_jobs.error_capture(spark, folder).collect()}
    assert errors == {(t, p, o): text for t, p, o, text in msgs if parse(text)[0] == "malformed"}


def test_decode_messages_records(spark, folder, msgs):
    got = {(r.topic, r.partition, r.offset, r.record_idx): r.record
           for r in message_jobs.decode_messages(spark, folder).collect()}
    want = {}
    for t, p, o, text in msgs:
        for i, e in enumerate(parse(text)[1]):
            want[(t, p, o, i)] = e
    assert got.keys() == want.keys()
    for k, text in got.items():
        assert json.dumps(json.loads(text), sort_keys=True) == json.dumps(want[k], sort_keys=True)


def test_profile_lookup_and_missing_users(spark, folder, msgs):
    con = duckdb.connect()
    store = dict(con.execute(f"select key, value from '{folder}/profile_store.parquet'").fetchall())
    got = {(r.topic, r.partition, r.offset, r.record_idx): (r.profile_key, r.found)
           for r in enrichment_jobs.profile_lookup_join(spark, folder).collect()}
    for t, p, o, text in msgs:
        for i, e in enumerate(parse(text)[1]):
            k = profile_key(e)
            assert got[(t, p, o, i)] == (k, profile_object(store, k) is not None)
    missing = {r.profile_key: r.records for r in enrichment_jobs.missing_profile_users(spark, folder).collect()}
    want = Counter(k for (k, found) in got.values() if k is not None and not found)
    assert missing == dict(want)


def test_profile_store_load(spark, folder):
    con = duckdb.connect()
    rows = con.execute(f"select key, value from '{folder}/profile_store.parquet'").fetchall()
    got = {r.key: (r.valid, r.segment, r.has_installment_card, r.credit_score)
           for r in profile_jobs.profile_store_load(spark, folder).collect()}
    for key, value in rows:
        obj = profile_object({key: value}, key)
        if obj is None:
            assert got[key] == (False, None, None, None)
            continue
        seg = obj.get("Segment") if isinstance(obj.get("Segment"), str) else None
        flag = obj.get("hasInstallmentCard")
        flag = (int(flag) if (isinstance(flag, (int, float)) and not isinstance(flag, bool) and flag in (0, 1))
                or isinstance(flag, bool) else None)
        score = obj.get("creditScore")
        score = score if isinstance(score, int) and not isinstance(score, bool) else None
        assert got[key] == (True, seg, flag, score), key


def test_decisions_as_of_message_time(spark, folder, msgs):
    con = duckdb.connect()
    updates = con.execute(f"select key, value, updated_at, update_id from '{folder}/profile_updates.parquet'").fetchall()
    stamps = dict(((t, p, o), ts) for t, p, o, ts in con.execute(
        f'select topic, "partition", "offset", "timestamp" from \'{folder}/topic_messages.parquet\'').fetchall())
    base = load_model(con, folder)
    by_key = {}
    for k, v, at, uid in updates:
        by_key.setdefault(k, []).append((at, uid, v))
    got = {(r.topic, r.partition, r.offset): (r.tag, r.message)
           for r in profile_jobs.decisions_profile_asof(spark, folder).collect()}
    for t, p, o, text in msgs:
        ts = stamps[(t, p, o)]
        store = dict(base.store)
        for k, writes in by_key.items():
            before = [w for w in writes if w[0] <= ts]
            if before:
                store[k] = max(before)[2]
        model = type(base)(base.rules, store, base.dim)
        assert got[(t, p, o)] == model.decision(t, text), (t, p, o)


def test_decision_reports_agree(spark, folder, msgs):
    model = load_model(duckdb.connect(), folder)
    decisions = Counter()
    for t, p, o, text in msgs:
        decisions[(t,) + model.decision(t, text)] += 1
    got = {(r.topic, r.tag, r.message): r.messages for r in decision_reports.decision_tag_counts(spark, folder).collect()}
    assert got == dict(decisions)
    summary = {r.rule_idx: (r.hits, r.first_hits) for r in decision_reports.rule_hit_summary(spark, folder).collect()}
    hits, firsts = Counter(), Counter()
    for t, p, o, text in msgs:
        m = model.matches(t, text)
        hits.update(j for _, j in m)
        if m:
            firsts[min(m)[1]] += 1
    assert summary == {j: (hits[j], firsts[j]) for j in range(len(model.rules))}
    actions = {(r.topic, r.partition, r.offset): [tuple(a) for a in r.actions]
               for r in decision_reports.collect_actions(spark, folder).collect()}
    for t, p, o, text in msgs:
        shape = parse(text)[0]
        if shape in ("object", "array") and model.matches(t, text):
            want = [(t, (model.rules[j].get("action") or {}).get("message") or "")
                    for _, j in sorted(model.matches(t, text))]
        else:
            want = [model.decision(t, text)]
        assert actions[(t, p, o)] == want


def test_landed_files(spark, folder):
    con = duckdb.connect()
    files = con.execute(f"select path, content from '{folder}/transaction_files.parquet'").fetchall()
    want = {}
    for path, content in files:
        try:
            if path.endswith(".jsonl"):
                recs = [json.loads(l.strip(WS)) for l in content.split("\n") if l.strip(WS)]
            else:
                v = json.loads(content.strip(WS))
                recs = v if isinstance(v, list) else None
        except ValueError:
            recs = None
        for i, r in enumerate(recs or []):
            want[(path, i)] = r
    got = {(r.path, r.record_idx): json.loads(r.record) for r in publish_jobs.json_array_scan(spark, folder).collect()}
    assert got == want
    pub = publish_jobs.publish_transaction_files(spark, folder).collect()
    assert {(r.path, int(r.key)): json.loads(r.value) for r in pub} == want
    assert all(r.topic == r.path.split("/")[1] for r in pub)


def test_card_messages_round_trip(spark, folder):
    pub = publish_jobs.publish_card_csv(spark, folder)
    keys = sorted(int(r.key) for r in pub.select("key").collect())
    assert keys == list(range(len(keys)))
    cards = spark.read.parquet(f"{folder}/card_transactions.parquet")
    schema = ", ".join(f"`{h}` {card_jobs.CARD_TYPES[c]}"
                       for h, c in zip(card_jobs.EXPORT_HEADERS, card_jobs.CARD_COLUMNS))
    back = pub.select(F.from_json("value", schema).alias("v")).select(
        *[F.col("v").getField(h).alias(c) for h, c in zip(card_jobs.EXPORT_HEADERS, card_jobs.CARD_COLUMNS)])
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, cards.collect()))


def test_quantiles_within_one_percent_of_rank(spark, folder):
    import bisect
    import math
    from oracle import run_sql
    sql = ("SELECT s.Category, a.amount_value FROM (" + card_jobs.PARSE_AMOUNT_SQL.replace("SELECT amount,", "SELECT mcc, amount,")
           + ") a LEFT JOIN (" + enrichment_jobs.CATEGORY_SNAPSHOT_SQL + ") s ON a.mcc = s.MCC "
           "WHERE a.amount_value IS NOT NULL AND NOT isnan(a.amount_value) AND NOT isinf(a.amount_value)")
    groups = {}
    for cat, v in run_sql(folder, sql)[1]:
        groups.setdefault(cat, []).append(v)
    got = {r.Category: r for r in card_jobs.amount_quantiles_by_category(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (cat, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cat, q, v)


def test_hot_key_split_equals_plain_join(spark):
    left = spark.range(0, 5000).select((F.when(F.col("id") % 3 == 0, F.lit("hot"))
                                        .otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))).alias("k"),
                                       F.col("id"))
    left = left.unionByName(spark.createDataFrame([(None, -1)], "k string, id long"))
    right = spark.range(0, 97).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("rk"),
                                      F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("hot", 1000)], "rk string, v long"))
    split = lookup_join(left, right, "k", "rk", right_rows=None)
    plain = left.join(right, left.k == right.rk, "left")
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert split.count() == left.count()
