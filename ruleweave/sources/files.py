"""Landed transaction files: one row per file with its path and whole content.

Files are ``landing/<topic>/.../batch-<n>.json`` (one JSON array) or ``.jsonl`` (JSON Lines).
Each file is decoded whole by one task, so files are read in parallel and records keep their
order within a file.  JSON Lines files that are too large for that are read by ``split_json_lines``, many
tasks to a file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruleweave.functions.json_values import decode_file
from ruleweave.operators.decode import spread
from ruleweave.operators.skew import lookup_join


def path_within(file_path: F.Column | str, folder: str) -> F.Column:
    """A file's path from the landing folder's own name on."""
    root = re.escape(folder.rstrip("/").rpartition("/")[2])
    return F.regexp_extract(file_path, f"/({root}/.*)$", 1)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files of a landing folder as ``(path, modified_at, content)`` rows; paths start with
    the landing folder's own name, so the topic is their second segment."""
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.json*").load(path))
    return raw.select(path_within("path", path).alias("path"), F.col("modificationTime").alias("modified_at"),
                      F.col("content").cast("string").alias("content"))


def file_topic(path: F.Column) -> F.Column:
    """The topic a landed file belongs to: the second segment of its path."""
    return F.split(path, "/")[1]


def decoded_files(files: DataFrame) -> DataFrame:
    """Files with ``readable``, ``reason`` and the ordered ``records`` (JSON texts)."""
    d = decode_file(F.col("content"), F.col("path").endswith(".jsonl"))
    return (spread(files.select("path", "content"))
            .select("path", file_topic(F.col("path")).alias("topic"), d.alias("d"))
            .select("path", "topic", "d.readable", "d.reason", "d.records"))


def file_records(decoded: DataFrame) -> DataFrame:
    """One row per record of each readable file, ``record_idx`` 0-based in file order."""
    return (decoded.filter("readable")
            .select("path", "topic", F.posexplode("records").alias("record_idx", "record"))
            .select("path", "topic", F.col("record_idx").cast("int").alias("record_idx"), "record"))


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """The quarantine: files that publish nothing, with their path and why."""
    return decoded.filter(~F.col("readable")).select("path", "topic", "reason")


def split_json_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records and the unreadable files of a landing folder's JSON Lines files, as ``file_records`` and
    ``unreadable_files`` give them, with each file read by as many tasks as it has splits.

    A task numbers the records of its splits.  A split's first number follows from the counts of the splits
    before it, which is one small row for each.  One record that isn't valid JSON makes its file unreadable.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.jsonl").option("lineSep", "\n").text(path)
             .select("value", path_within("_metadata.file_path", path).alias("path"), F.col("_metadata.file_block_start").alias("start"))
             .where(F.col("value").rlike(r"[^ \t\r\n]")))
    found = (lines.select("path", F.concat_ws("\n", "path", "start").alias("split"), "start", F.monotonically_increasing_id().alias("at"),
                          decode_file(F.col("value"), F.lit(True)).alias("d"))
             .select("path", "split", "start", "at", "d.readable", F.col("d.records")[0].alias("record")).checkpoint())
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("path", "start", "split").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.min("readable").alias("fine"))
    splits = splits.select(F.col("split").alias("_split"), F.min("fine").over(Window.partitionBy("path")).alias("fine"),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")).checkpoint()
    numbered = lookup_join(found, splits, "split", "_split", right_rows=splits.count()).select(
        "path", file_topic(F.col("path")).alias("topic"), (F.col("at") + F.col("shift")).cast("int").alias("record_idx"), "record",
        "readable", "fine")
    wrong = numbered.where(~F.col("readable")).groupBy("path", "topic").agg(F.min("record_idx").alias("n"))
    return (numbered.where("fine").select("path", "topic", "record_idx", "record"),
            wrong.select("path", "topic", F.concat(F.lit("record "), F.col("n") + 1, F.lit(" is not valid JSON")).alias("reason")))
