"""Reports for the people who run the deployment and write its rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruleweave.plans.matching_jobs import RECORD_KEY, match_rules, match_rules_bulk
from ruleweave.plans.tables import Tables

LAG_GROUP = ["topic", "hour"]
SPAN_MICROS = 1_000     # lags that are counted together before any are put in order

# Lag from each message's timestamp to its first logged decision, per topic and hour of decision.
DECISION_LATENCY_SQL = """
with first as (
  select l.topic, min(l.decided_at) as decided_at, m.timestamp
  from decision_log l join topic_messages m
    on l.topic = m.topic and l.partition = m.partition and l."offset" = m."offset"
  group by l.topic, l.partition, l."offset", m.timestamp),
lags as (select topic, date_trunc('hour', decided_at) as hour,
                (epoch_us(decided_at) - epoch_us(timestamp)) / 1e6 as lag from first)
select topic, hour, count(*) as decided, avg(lag) as lag_avg, quantile_disc(lag, 0.5) as lag_p50,
       quantile_disc(lag, 0.95) as lag_p95, max(lag) as lag_max
from lags group by topic, hour
"""


def lag_at(lags: DataFrame, spans: DataFrame, percent: int, name: str) -> DataFrame:
    """For each topic and hour, the smallest lag that ``percent`` of its lags don't exceed.

    Running totals show which span of lags holds it, so that only the lags of that span are put in order.
    """
    rank = F.call_function("div", F.col("decided") * percent + 99, F.lit(100))
    holding = (spans.where((F.col("before") < rank) & (rank <= F.col("before") + F.col("n")))
               .select(*LAG_GROUP, "span", (rank - F.col("before")).alias("nth")))
    within = F.row_number().over(Window.partitionBy(*LAG_GROUP, "span").orderBy("lag"))
    return (lags.join(holding, [*LAG_GROUP, "span"]).withColumn("place", within).where("place = nth")
            .select(*LAG_GROUP, (F.col("lag") / 1e6).alias(name)))


def decision_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour, how many messages were decided and how long after their timestamps.

    A message that was decided several times counts once, at its first decision.
    """
    t = Tables(spark, folder)
    key = ["topic", "partition", "offset"]
    first = t.decision_log.groupBy(*key).agg(F.min("decided_at").alias("decided_at"))
    lag = F.unix_micros("decided_at") - F.unix_micros("timestamp")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("decided_at") / 3_600_000_000) * 3600)
    lags = (t.topic_messages.select(*key, "timestamp").join(first, key)
            .select("topic", hour.alias("hour"), lag.alias("lag"), F.floor(lag / SPAN_MICROS).alias("span")).checkpoint())
    group = Window.partitionBy(*LAG_GROUP)
    spans = (lags.groupBy(*LAG_GROUP, "span").agg(F.count("*").alias("n"), F.sum("lag").alias("sum"), F.max("lag").alias("max"))
             .withColumn("decided", F.sum("n").over(group))
             .withColumn("before", F.sum("n").over(group.orderBy("span")) - F.col("n")))
    totals = spans.groupBy(*LAG_GROUP).agg(F.sum("n").alias("decided"), (F.sum("sum") / F.sum("n") / 1e6).alias("lag_avg"),
                                           (F.max("max") / 1e6).alias("lag_max"))
    found = totals.join(lag_at(lags, spans, 50, "lag_p50"), LAG_GROUP).join(lag_at(lags, spans, 95, "lag_p95"), LAG_GROUP)
    return found.select(*LAG_GROUP, "decided", "lag_avg", "lag_p50", "lag_p95", "lag_max")


def overlaps(matches: DataFrame) -> DataFrame:
    """Pairs of rules that match the same records, from one row for each match.

    A record's list holds at most one entry for each rule.
    """
    lists = matches.groupBy(*RECORD_KEY).agg(F.array_sort(F.collect_set("rule_idx")).alias("rules"))
    later = lists.select("rules", F.posexplode("rules").alias("before", "later_idx"))
    totals = later.groupBy("later_idx").agg(F.count("*").alias("later_hits"),
                                            F.count_if(F.col("before") == 0).alias("later_free"))
    pairs = (later.where("before > 0")
             .select("later_idx", F.explode(F.slice("rules", F.lit(1), F.col("before"))).alias("earlier_idx"))
             .groupBy("earlier_idx", "later_idx").agg(F.count("*").alias("both_hits")))
    return pairs.join(totals, "later_idx").select("earlier_idx", "later_idx", "both_hits", "later_hits", "later_free")


def rule_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which rules of the active set and of the large catalogue are shadowed by earlier ones.

    ``later_free`` counts the later rule's records that no earlier rule of its set matches.
    """
    sets = [("core", match_rules), ("bulk", match_rules_bulk)]
    core, bulk = [overlaps(job(spark, folder)).select(F.lit(name).alias("set_name"), "*") for name, job in sets]
    return core.union(bulk)
