"""Jobs over the message topics alone: inspection, payload shapes, guards and redeliveries.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.operators import decode
from ruleweave.plans.tables import Tables
from ruleweave.sources import topics


# Every message with its key and value as text; an empty key is null.
INSPECT_TOPIC_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       nullif(decode(key), '') AS key_text, decode(value) AS value_text
FROM topic_messages
"""

# Messages repeating an earlier (key, value) of their topic partition, byte for byte.
REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", first_offset FROM (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset
  FROM topic_messages WHERE value IS NOT NULL)
WHERE "offset" > first_offset
"""


def _parsed(spark: SparkSession, folder: str, keep_text: bool = False, keep_fields=frozenset()):
    return decode.parse_messages(Tables(spark, folder).topic_messages, keep_text=keep_text,
                                 keep_fields=keep_fields)


def inspect_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every message from the earliest offsets, with key and value as text."""
    return topics.inspect_topic(Tables(spark, folder).topic_messages)


def blank_message_guard(spark: SparkSession, folder: str) -> DataFrame:
    return decode.blank_message_guard(_parsed(spark, folder))


def invalid_shape_guard(spark: SparkSession, folder: str) -> DataFrame:
    return decode.invalid_shape_guard(_parsed(spark, folder))


def error_capture(spark: SparkSession, folder: str) -> DataFrame:
    return decode.error_capture(_parsed(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_messages(_parsed(spark, folder, keep_text=True))


def message_shape_counts(spark: SparkSession, folder: str) -> DataFrame:
    return decode.message_shape_counts(_parsed(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return topics.redelivered_messages(Tables(spark, folder).topic_messages)
