"""The routed sink of the continuous decision job: each line goes to the topic that its content selects.

A destination topic is a table of lines, each with the topic, partition and offset of its message.
Every micro-batch writes the lines of all destinations into a folder of its own and replaces that
folder when it is run again, so that a stop at any point loses no line and repeats none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.plans.decision_job import DecisionContext, decide
from ruleweave.plans.decision_reports import (DESTINATION_PREFIX, MESSAGE_KEY, refuse_source_topics, route_decisions,
                                              route_keys_of)
from ruleweave.session import written_whole

LINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, route_key STRING, line STRING, destination STRING"


def start_routed_stream(ctx: DecisionContext, stream: DataFrame, source_topics: list[str], output_path: str,
                        checkpoint_path: str, trigger: dict | None = None, prefix: str = DESTINATION_PREFIX,
                        send: Callable[[DataFrame], None] | None = None):
    """Decide a message stream and write each line to its destination; returns the ``StreamingQuery``.

    ``source_topics`` are the topics that the stream reads: a configuration that would write into one of
    them is refused before any message is read.  ``send`` also hands each batch on to a message broker, as
    (``topic``, ``key``, ``value``) rows: for Kafka, pass ``publish_jobs.write_messages`` with its options.
    Brokers keep what they get, so a batch that is run again is sent again; the key names the line's
    message, and readers can drop repeats by it.
    """
    keys = route_keys_of(ctx)
    refuse_source_topics(source_topics, keys, prefix)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = route_decisions(decide(ctx, batch, with_payload=False), source_topics, keys, prefix)
        path = f"{output_path}/batch_id={batch_id}"
        (routed.select(*MESSAGE_KEY, "route_key", "line", "destination")
         .write.mode("overwrite").partitionBy("destination").parquet(path))
        if send:
            lines = batch.sparkSession.read.schema(LINE_SCHEMA).parquet(path)
            send(lines.select(F.col("destination").alias("topic"), F.concat_ws("/", *MESSAGE_KEY).alias("key"),
                              F.col("line").alias("value")))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_destinations(spark: SparkSession, output_path: str) -> DataFrame:
    """The lines of all destination topics; those of one are ``where("destination = ...")``, which reads no others.

    A batch counts once it is written whole.
    """
    batches = written_whole(spark, f"{output_path}/batch_id=*")
    if not batches:
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).option("basePath", output_path).parquet(*batches)
