"""Impact reports, offers, custom dimensions and alerts against the plain-Python model."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from brute_force import Model, load_model, messages, parse, profile_key
from ruleweave.operators.decode import message_records, parse_messages
from ruleweave.operators.enrich import with_profile_key
from ruleweave.plans import decision_reports, impact_reports
from ruleweave.plans.decision_job import prepare, run_decision_job
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.tables import Tables
from ruleweave.sources.rules import InvalidRuleSet, read_rule_file, rule_predicates, validate_rule_sets
from table_folders import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con():
    return duckdb.connect()


def line(model, topic, text):
    return ", ".join(model.decision(topic, text))


def test_rule_release_impact(spark, folder, con):
    new = load_model(con, folder)
    document = con.execute(f"select document from '{folder}/rule_sets.parquet' where set_name = 'core' and version < "
                           f"(select max(version) from '{folder}/rule_sets.parquet' where set_name = 'core') "
                           "order by version desc limit 1").fetchone()[0]
    old = Model(json.loads(document)["businessRules"], new.store, new.dim)
    want = {}
    for t, p, o, text in messages(con, folder):
        lines = line(old, t, text), line(new, t, text)
        if lines[0] != lines[1]:
            want[t, p, o] = (*lines, *[min(m.matches(t, text), default=(None, None))[1] for m in (old, new)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in impact_reports.rule_release_impact(spark, folder).collect()}
    assert got == want and want


def test_equal_rule_sets_change_nothing(spark, folder):
    t = Tables(spark, folder)
    ctx = prepare(spark, t.rule_sets, t.merchant_categories, t.profile_store)
    same = replace(ctx.rule_set, version=0)
    assert impact_reports.compare_rule_sets(ctx, same, t.topic_messages).isEmpty()


def test_profile_change_impact(spark, folder, con):
    model = load_model(con, folder)
    by_key = defaultdict(list)
    for t, p, o, text in messages(con, folder):
        for key in {profile_key(r) for r in parse(text)[1]} - {None}:
            by_key[key].append((t, text))
    want, current = Counter(), {}
    writes = con.execute(f"select distinct update_id, key, value, updated_at from '{folder}/profile_updates.parquet' "
                         "order by updated_at, update_id").fetchall()
    for update, key, value, _ in writes:
        old = current.get(key, model.store.get(key))
        current[key] = value
        before, after = [Model(model.rules, model.store | {key: v}, model.dim) for v in (old, value)]
        for t, text in by_key[key]:
            lines = line(before, t, text), line(after, t, text)
            if lines[0] != lines[1]:
                want[update, key, *lines] += 1
    got = {tuple(r)[:4]: r.messages for r in impact_reports.profile_change_impact(spark, folder).collect()}
    assert got == want


def test_messages_of_a_busy_customer_are_counted_before_changes_meet_them(spark):
    t, ctx = context(spark, data_dir("sf0.001"))
    # Profiles and messages are made up for the test.
    profiles = impact_reports.viewed_profiles(spark.createDataFrame(
        [(json.dumps({"Segment": s, "hasInstallmentCard": i}),) for s in ("Gold", "Basic", "Student", "Platinum") for i in (0, 1)],
        "value string"), ctx).select("profile.*")
    keys = profiles.agg(F.lit("User1").alias("key"), F.sort_array(F.collect_set("view")).alias("tried"), F.max("view").alias("stored"))
    messages = spark.range(3000).select(
        F.lit("CreditCardTransaction").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit('{"User": 1, "Amount": "$5000.00", "MCC": 5411}').cast("binary").alias("value"))
    found = impact_reports.message_outcomes(ctx, messages, keys, profiles).collect()
    assert [(r.key, r.n) for r in found] == [("User1", 3000)] and len(found[0].outcome) == 8


def test_views_are_computed_by_compiled_code(spark):
    """The JVM interprets methods of over 8000 bytes, which takes several times as long."""
    t, ctx = context(spark, data_dir("sf0.001"))
    records = with_profile_key(message_records(parse_messages(t.topic_messages, keep_text=False, keep_fields=ctx.fields())))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")    # adaptive plans generate their code while they run
    try:
        views = impact_reports.as_rules_see_it(records, ctx, "rec").select("offset", "profile_key", "rec", "view")
        code = spark._jvm.PythonSQLUtils.explainString(views._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_customer_offers(spark, folder, con):
    model = load_model(con, folder)
    seen, want = set(), defaultdict(list)
    for t, p, o, key, value, at in con.execute(f'select topic, "partition", "offset", key, value, epoch_us(timestamp) from '
                                               f"'{folder}/topic_messages.parquet' order by 1, 2, 3").fetchall():
        text = None if value is None else bytes(value).decode("utf-8", "replace")
        found = model.matches(t, text)
        if found and (t, p, key, value) not in seen:
            user, offer = profile_key(parse(text)[1][min(found)[0]]), model.decision(t, text)[1]
            if user and offer:
                want[user, offer].append(at)
        seen.add((t, p, key, value))
    micros = "unix_micros(first_at) as first_at", "unix_micros(last_at) as last_at"
    got = {(r.profile_key, r.offer): (r.times, r.first_at, r.last_at) for r in
           decision_reports.customer_offers(spark, folder).selectExpr("profile_key", "offer", "times", *micros).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_rule_file_and_join_column(spark, folder, con, tmp_path):
    """A dimension joined on a profile field: its category reaches the rules like any other."""
    t = Tables(spark, folder)
    # Rules made up for the test.
    rule = lambda category: {"triggerEvent": "CreditCardTransaction", "action": {"message": f"for {category}"},
                             "conditions": [{"Category": {"operator": "==", "value": category}}]}
    (tmp_path / "rules.json").write_text(json.dumps({"businessRules": [rule("Fuel"), rule("Groceries")]}, indent=1))
    dimension = spark.createDataFrame([("Gold", "Groceries"), ("Silver", "Fuel")], "Segment string, Category string")
    rules = read_rule_file(spark, str(tmp_path / "rules.json"))
    got = Counter(r.line for r in run_decision_job(spark, t.topic_messages, t.profile_store, dimension, rules,
                                                   join_column="Segment").collect())
    category = {"Gold": "Groceries", "Silver": "Fuel"}
    want = Counter()
    model = Model([], load_model(con, folder).store, {})
    for topic, p, o, text in messages(con, folder):
        offers = [category.get(s) for _, _, get in model.records(topic, text)
                  if isinstance(s := get("Segment"), str) and get("Category") is None]
        first = next((c for c in offers if c), None)
        want[f"{topic}, for {first}" if first and topic == "CreditCardTransaction" else line(model, topic, text)] += 1
    assert got == want and got["CreditCardTransaction, for Fuel"]
    with pytest.raises(ValueError, match="no column 'Region'"):
        prepare(spark, rules, dimension, t.profile_store, join_column="Region")
    (tmp_path / "rules.json").write_text("{")
    with pytest.raises(InvalidRuleSet):
        prepare(spark, rules, dimension, t.profile_store, join_column="Segment")


def test_unusual_rule_documents(spark):
    """Repeated keys, NaN and long integers are read as the decoder of messages reads them."""
    test = '{"F": {"operator": "==", "value": 1, "value": %s}}'
    document = '{"businessRules": [{"conditions": [%s]}]}' % ", ".join(test % v for v in ("NaN", "1" * 20, "2.0", "7"))
    sets = spark.createDataFrame([(1, "made up", 1, document)], "set_id long, set_name string, version int, document string")
    assert validate_rule_sets(sets).first().valid
    kinds = [r.literal_kind for r in rule_predicates(sets).orderBy("pred_idx").collect()]
    assert kinds == ["float", "integer", "float", "integer"]
