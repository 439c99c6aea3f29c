"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

import datetime as dt

import pytest

from table_folders import data_dir
from oracle import multiset, run_sql
from ruleweave.plans import card_jobs, enrichment_jobs, message_jobs, profile_jobs

CASES = [
    ("parse_amount", card_jobs.parse_amount, card_jobs.PARSE_AMOUNT_SQL),
    ("unreadable_amounts", card_jobs.unreadable_amounts, card_jobs.UNREADABLE_AMOUNTS_SQL),
    ("category_dimension_load", enrichment_jobs.category_dimension_load, enrichment_jobs.CATEGORY_SNAPSHOT_SQL),
    ("profile_upsert", profile_jobs.profile_upsert, profile_jobs.PROFILE_UPSERT_SQL),
    ("inspect_topic", message_jobs.inspect_topic, message_jobs.INSPECT_TOPIC_SQL),
    ("redelivered_messages", message_jobs.redelivered_messages, message_jobs.REDELIVERED_MESSAGES_SQL),
]


def _spark_rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    cols, want = run_sql(folder, sql)
    got = _spark_rows(job(spark, folder), cols)
    assert multiset(got) == multiset(want)
