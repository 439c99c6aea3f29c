"""Values of single-step jobs against the plain-Python model, on the copy with nulls and repeated rows."""

from collections import Counter, defaultdict

import duckdb
import pytest

from brute_force import MISSING, amount, load_model, messages, parse, predicate, profile_key, profile_object, rule_matches
from ruleweave.plans import decision_reports, enrichment_jobs, matching_jobs
from table_folders import data_dir

PAIR = ("topic", "partition", "offset", "record_idx", "rule_idx")


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def model(folder):
    return load_model(duckdb.connect(), folder)


@pytest.fixture(scope="module")
def texts(folder):
    return messages(duckdb.connect(), folder)


@pytest.fixture(scope="module")
def pairs(model, texts):
    """Each record's field lookup with each rule of its topic."""
    return [((t, p, o, i, j), rule, get) for t, p, o, text in texts for i, _, get in model.records(t, text)
            for j, rule in enumerate(model.rules) if rule.get("triggerEvent") == t]


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def predicates_of(rule):
    for scope in ("conditions", "customerProfile"):
        for k, entry in enumerate(rule.get(scope) or []):
            for field, test in entry.items():
                yield scope, k, field, test


def test_trigger_pairs(spark, folder, pairs):
    assert rows(matching_jobs.trigger_filter(spark, folder), *PAIR) == Counter(key for key, _, _ in pairs)


@pytest.mark.parametrize("job, kinds", [
    (matching_jobs.numeric_predicate, (int, bool)), (matching_jobs.boolean_predicate, (bool,)),
    (matching_jobs.string_predicate, (str,))])
def test_single_predicates(spark, folder, pairs, job, kinds):
    want = Counter((*key, scope, k, field, predicate(scope, test, get, field)) for key, rule, get in pairs
                   for scope, k, field, test in predicates_of(rule) if type(test.get("value")) in kinds)
    assert rows(job(spark, folder)) == want


def test_absent_fields_fail_their_rule_only(spark, folder, pairs):
    want = Counter((*key, scope, k, field) for key, rule, get in pairs for scope, k, field, test in predicates_of(rule)
                   if type(test.get("value")) in (int, bool, str) and (get(field) is MISSING or get(field) is None))
    assert want and rows(matching_jobs.fail_closed_rules(spark, folder)) == want


@pytest.mark.parametrize("job, scope", [(matching_jobs.transaction_conditions, "conditions"),
                                        (matching_jobs.profile_conditions, "customerProfile")])
def test_single_lists(spark, folder, pairs, job, scope):
    want = Counter(key for key, rule, get in pairs if rule_matches(rule, key[0], get, scopes=(scope,)))
    assert rows(job(spark, folder)) == want


def test_typed_mode_differences(spark, folder, pairs):
    want = Counter()
    for key, rule, get in pairs:
        default, typed = (rule_matches(rule, key[0], get, typed=x) for x in (False, True))
        want.update([(*key, default, typed)] if default != typed else [])
    assert want and rows(decision_reports.typed_mode_pairs(spark, folder)) == want


def test_enrichment(spark, folder, model, texts):
    """Category and profile of each record, looked up alone, as one unit and independently."""
    alone, unit, independent = Counter(), Counter(), Counter()
    coverage = defaultdict(lambda: [0, 0, 0, 0])
    for t, p, o, text in texts:
        for i, rec in enumerate(parse(text)[1]):
            value = rec.get("MCC") if isinstance(rec, dict) else None
            mcc = value if type(value) is int else None
            found = model.dim.get(mcc, (None, None))
            has_profile = profile_object(model.store, profile_key(rec)) is not None
            alone[t, p, o, i, mcc, *found] += 1
            unit[t, p, o, i, has_profile, *(found if has_profile else (None, None))] += 1
            independent[t, p, o, i, has_profile, *found] += 1
            paid = amount(rec.get("Amount")) if isinstance(rec, dict) else None
            for k, one in enumerate([True, not has_profile, has_profile and found[0] is None, paid is None or paid != paid]):
                coverage[t][k] += one
    key, names = PAIR[:4], ("Category", "Description")
    assert rows(enrichment_jobs.dimension_left_join(spark, folder), *key, "MCC", *names) == alone
    assert rows(enrichment_jobs.enrich_or_passthrough(spark, folder), *key, "enriched", *names) == unit
    assert rows(enrichment_jobs.enrich_independent(spark, folder), *key, "enriched", *names) == independent
    assert rows(enrichment_jobs.enrichment_coverage(spark, folder)) == Counter((t, *n) for t, n in coverage.items())


def test_codes_without_a_category(spark, folder, model, texts):
    cards = Counter(c for c, in duckdb.sql(f"select mcc from '{folder}/card_transactions.parquet'").fetchall())
    topic = Counter(r["MCC"] for *_, text in texts for r in parse(text)[1] if isinstance(r, dict) and type(r.get("MCC")) is int)
    want = Counter((c, cards[c], topic[c]) for c in {*cards, *topic} - {None, *model.dim})
    assert want and rows(enrichment_jobs.dimension_miss_codes(spark, folder)) == want


def test_decisions_by_day_and_destination(spark, folder, model, texts):
    decided = {(t, p, o): model.decision(t, text) for t, p, o, text in texts}
    none = Counter((*key, *d) for key, d in decided.items() if d[0] == "None")
    assert none and rows(decision_reports.no_match_default(spark, folder)) == none
    routed = Counter((*key, tag, f"decisions.{tag}", f"{tag}, {text}") for key, (tag, text) in decided.items())
    assert rows(decision_reports.routed_decisions(spark, folder)) == routed
    days = {(t, p, o): day for t, p, o, day in duckdb.sql(
        f"""select topic, "partition", "offset", (make_timestamp(epoch_us(timestamp)))::date
            from '{folder}/topic_messages.parquet'""").fetchall()}
    daily = Counter((key[0], days[key], tag) for key, (tag, _) in decided.items())
    assert {r[:3]: r[3] for r in rows(decision_reports.decision_daily_counts(spark, folder))} == daily


def test_estimated_reach_is_close(spark, folder):
    exact = {r.rule_idx: r.users for r in decision_reports.rule_hit_summary(spark, folder).collect() if r.hits}
    close = {r.rule_idx: r.users_est for r in decision_reports.offer_reach_approx(spark, folder).collect()}
    assert close.keys() == exact.keys()
    assert all(abs(close[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
