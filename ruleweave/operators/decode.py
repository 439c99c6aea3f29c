"""Message decoding: classify each payload, split it into records, and the message-level guards.

Every message has exactly one shape: ``blank`` (null, empty or only white space), ``malformed``
(not exactly one JSON value), ``scalar`` (a JSON number, string, boolean or null), ``object``,
``empty_array`` or ``array``.  Objects carry one record, arrays one per element, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruleweave.functions.columns import EMPTY_INPUT, INVALID_SHAPE, MALFORMED
from ruleweave.functions.json_values import decode_payload

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the cluster's parallelism before Python work.

    A large input already has one split per file block, so this adds nothing there; a small
    table stored as one file would otherwise decode on a single core.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def parse_messages(messages: DataFrame, keep_text: bool = True, keep_fields=None,
                   spread_input: bool = True) -> DataFrame:
    """Messages with their ``shape`` and decoded ``records`` (see ``decode_payload``).

    Keeps the coordinates, timestamp, key and value.  Only ``value`` crosses into Python.
    """
    cols = [c for c in ("topic", "partition", "offset", "timestamp", "key", "value")
            if c in messages.columns]
    m = messages.select(*cols)
    if spread_input:
        m = spread(m)
    p = decode_payload(F.col("value"), keep_text=keep_text, keep_fields=keep_fields)
    return (m.withColumn("p", p)
            .select(*cols, F.col("p.shape").alias("shape"), F.col("p.records").alias("records")))


def message_records(parsed: DataFrame) -> DataFrame:
    """One row per record of each object or array message, ``record_idx`` 0..n-1 in array order.

    ``rec`` is the record's typed field map (null for a record that is not a JSON object).
    """
    keep = [c for c in MESSAGE_COLUMNS if c in parsed.columns]
    return (parsed.filter(F.col("shape").isin("object", "array"))
            .select(*keep, F.posexplode("records").alias("record_idx", "r"))
            .select(*keep, F.col("record_idx").cast("int").alias("record_idx"),
                    F.col("r.record").alias("record"), F.col("r.is_object").alias("is_object"),
                    F.col("r.fields").alias("rec")))


def decode_messages(parsed: DataFrame) -> DataFrame:
    return message_records(parsed).select("topic", "partition", "offset", "record_idx", "record")


def _guard(parsed: DataFrame, shape: str, pair: tuple[str, str]) -> DataFrame:
    return (parsed.filter(F.col("shape") == shape)
            .select("topic", "partition", "offset",
                    F.lit(pair[0]).alias("tag"), F.lit(pair[1]).alias("message")))


def blank_message_guard(parsed: DataFrame) -> DataFrame:
    """``Error, Empty input`` for each blank message."""
    return _guard(parsed, "blank", EMPTY_INPUT)


def invalid_shape_guard(parsed: DataFrame) -> DataFrame:
    """The invalid-format error for each message that is a JSON scalar."""
    return _guard(parsed, "scalar", INVALID_SHAPE)


def error_capture(parsed: DataFrame) -> DataFrame:
    """The malformed-JSON error for each unreadable message, with its full payload kept."""
    return (parsed.filter(F.col("shape") == "malformed")
            .select("topic", "partition", "offset",
                    F.lit(MALFORMED[0]).alias("tag"), F.lit(MALFORMED[1]).alias("message"),
                    F.col("value").cast("string").alias("payload")))


def message_shape_counts(parsed: DataFrame) -> DataFrame:
    """Messages and the records they carry, per topic and shape."""
    return (parsed.groupBy("topic", "shape")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(F.col("shape").isin("object", "array"), F.size("records"))
                       .otherwise(F.lit(0))).cast("bigint").alias("records")))
