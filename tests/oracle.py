"""Run reference SQL with DuckDB over a folder's tables, registered as views."""

import math
from collections import Counter

import duckdb

TABLES = ("card_transactions", "topic_messages", "profile_store", "profile_updates",
          "transaction_files", "merchant_categories", "rule_sets")


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)
