"""Publishing datasets to topics: landed files and the card export, as keyed JSON messages.

The writer takes any sink format.  With ``fmt="kafka"`` the frame's ``topic``, ``key`` and
``value`` columns are written with ``kafka.acks=all``; a file format writes one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.plans.card_jobs import CARD_COLUMNS, EXPORT_HEADERS
from ruleweave.plans.tables import Tables
from ruleweave.session import work_path
from ruleweave.sources import files as landed

CARD_TOPIC = "CreditCardTransaction"


def write_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                   options: dict | None = None) -> None:
    """Write ``(topic, key, value)`` messages: to Kafka with every acknowledgement required, or
    to files partitioned by topic."""
    if fmt == "kafka":
        opts = {"kafka.acks": "all"}
        opts.update(options or {})
        messages.select("topic", "key", "value").write.format("kafka").options(**opts).save()
        return
    (messages.write.mode("overwrite").format(fmt).options(**(options or {}))
     .partitionBy("topic").save(path))


def dense_ordinals(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Adds ``name``: 0..n-1, each used once, without moving rows between tasks.

    Each row's task and position come from ``monotonically_increasing_id``; one small job
    counts rows per task, and the running offsets (one row per task) are broadcast back.  The
    input is checkpointed first so both passes see the same rows in the same tasks.
    """
    spark = df.sparkSession
    base = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    base = base.withColumn("_task", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = base.groupBy("_task").count().orderBy("_task").collect()
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["_task"], running))
        running += row["count"]
    off = spark.createDataFrame(offsets or [(0, 0)], "_task BIGINT, _start BIGINT")
    return (base.join(F.broadcast(off), "_task")
            .withColumn(name, F.col("_start") + F.col("_pos"))
            .drop("_mid", "_task", "_pos", "_start"))


def card_messages(cards: DataFrame) -> DataFrame:
    """One keyed JSON message per export row, nulls kept, under the export's header names."""
    value = F.to_json(F.struct(*[F.col(c).alias(h) for c, h in zip(CARD_COLUMNS, EXPORT_HEADERS)]),
                      {"ignoreNullFields": "false"})
    keyed = dense_ordinals(cards.select(value.alias("value")))
    return keyed.select(F.lit(CARD_TOPIC).alias("topic"),
                        F.col("ordinal").cast("string").alias("key"), "value")


def publish_card_csv(spark: SparkSession, folder: str) -> DataFrame:
    msgs = card_messages(Tables(spark, folder).card_transactions)
    path = work_path(spark, "published-cards")
    write_messages(msgs, fmt="parquet", path=path)
    return spark.read.parquet(path).select("topic", "key", "value")


def publish_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of each readable landed file as a message keyed by its position in the file;
    unreadable files are quarantined with their path."""
    decoded = landed.decoded_files(Tables(spark, folder).transaction_files).checkpoint(eager=True)
    base = work_path(spark, "published-files")
    landed.unreadable_files(decoded).write.mode("overwrite").parquet(f"{base}/quarantine")
    msgs = landed.file_records(decoded).select(
        "path", "topic", F.col("record_idx").cast("string").alias("key"), F.col("record").alias("value"))
    write_messages(msgs, fmt="parquet", path=f"{base}/messages")
    return spark.read.parquet(f"{base}/messages").select("path", "topic", "key", "value")


def json_array_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each readable landed file; unreadable files are quarantined."""
    decoded = landed.decoded_files(Tables(spark, folder).transaction_files).checkpoint(eager=True)
    landed.unreadable_files(decoded).write.mode("overwrite").parquet(
        work_path(spark, "file-quarantine"))
    return landed.file_records(decoded).select("path", "topic", "record_idx", "record")
