"""The review reports against reference SQL and a plain count."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from ruleweave.plans import matching_jobs, review_reports
from table_folders import data_dir


@pytest.mark.parametrize("scale, zone", [("sf0.001", "UTC"), ("odd", "Asia/Kolkata")])
def test_decision_latency(spark, scale, zone):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in ("topic_messages", "decision_log"):
        con.execute(f"create view {name} as select * from '{folder}/{name}.parquet'")
    want = {(r[0], r[1].replace(tzinfo=None)): r[2:] for r in con.execute(review_reports.DECISION_LATENCY_SQL).fetchall()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)      # hours are UTC hours in any session
    try:
        report = review_reports.decision_latency_report(spark, folder)
        found = report.select("topic", F.unix_seconds("hour").alias("hour"), *report.columns[2:]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = {(r.topic, datetime.fromtimestamp(r.hour, UTC).replace(tzinfo=None)): tuple(r)[2:] for r in found}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_rule_overlaps(spark):
    folder = data_dir("odd")
    want = {}
    for name, job in (("core", matching_jobs.match_rules), ("bulk", matching_jobs.match_rules_bulk)):
        lists = defaultdict(set)
        for r in job(spark, folder).collect():
            lists[r.topic, r.partition, r.offset, r.record_idx].add(r.rule_idx)
        both = Counter((a, b) for rules in lists.values() for a in rules for b in rules if a < b)
        hits = Counter(b for rules in lists.values() for b in rules)
        free = Counter(min(rules) for rules in lists.values())
        want |= {(name, a, b): (n, hits[b], free[b]) for (a, b), n in both.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in review_reports.rule_overlap_report(spark, folder).collect()}
    assert got == want
