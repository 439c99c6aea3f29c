"""Draws the documents of a corpus that read most like a target text collection.

An untrained pre-tokenizer splits lower-cased text into words with their offsets.  Runs of words, taken
as pairs of offsets, fall into hashed buckets.  A bucket's gain is the log of how much more often the
target fills it than the corpus does, a document's weight is the sum over its runs, and a noise that
depends on the document alone turns the highest weights into a weighted draw without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import Split

from ruleweave.llm.frames import add_columns, saved

BUCKETS = 10_000
RUN_WORDS = 1               # longest run of words that counts
LEAST_WORDS = 20            # shorter documents are never drawn
PERCENT = 10                # of the documents that are long enough
SEED = 2024
PIECE_CHARS = 200_000       # text split at a time

# Everything between words: ASCII characters other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
NEXT_BETWEEN = re.compile(BETWEEN)


class RunBuckets:
    """Gives the buckets of all runs of up to ``run_words`` words of a text."""

    def __init__(self, run_words: int, buckets: int):
        self.run_words, self.buckets = run_words, buckets
        self.words = Split(Regex(BETWEEN + "+"), "removed")
        self.single_blanks = Replace(Regex(BETWEEN + "+"), " ")

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words and the bucket of every run, repeats included."""
        text = text.encode().lower().decode()   # lowers A-Z only
        if self.run_words > 1:                  # then a run's offsets cut out its words joined by one blank
            text = self.single_blanks.normalize_str(text)
        found, n_words, start, end, again = [np.zeros(0, np.int64)], 0, 0, 0, 0
        while end < len(text):
            cut = NEXT_BETWEEN.search(text, end + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            piece = text[start:end]
            places = [place for _, place in self.words.pre_tokenize_str(piece)]
            n_words += len(places) - again
            for k in range(1, self.run_words + 1):
                last = max(again, k - 1)        # runs that end in a word of the piece before are known
                runs = zip(places[last - k + 1:], places[last:])
                found.append(np.array([crc32(piece[a:b].encode()) for (a, _), (_, b) in runs], np.int64) % self.buckets)
            again = min(self.run_words - 1, len(places))
            start = start + places[-again][0] if again else end
        return n_words, np.concatenate(found)


def with_buckets(docs: DataFrame, run_words: int, buckets: int) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``filled``, the buckets of all runs as packed integers."""
    kind = bucket_type(buckets)

    def prepare():
        runs = RunBuckets(run_words, buckets)

        def compute(texts: list[str]) -> list[pa.Array]:
            found = [runs.of(t) for t in texts]
            return [pa.array([n for n, _ in found], pa.int64()), pa.array([len(x) for _, x in found], pa.int64()),
                    pa.array([x.astype(kind).tobytes() for _, x in found], pa.binary())]
        return compute
    return add_columns(docs, "n_words long, n_features long, filled binary", prepare)


def bucket_type(buckets: int) -> type:
    return np.uint16 if buckets <= 2 ** 16 else np.uint32


def histogram(filled: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket: one small array from each task, added up by bucket."""
    kind = bucket_type(buckets)

    def count(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.bincount(np.frombuffer(x.as_buffer(), kind), minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in filled.select("filled").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([floor(1000 * log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weight(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``weight``, the sum of gains over each row's runs, in place of ``filled``."""
    kind = bucket_type(len(gains))
    kept = [c for c in rows.columns if c != "filled"]

    def add(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gains[np.frombuffer(x.as_buffer(), kind)].sum()) for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weight, pa.int64())], names=[*kept, "weight"])

    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField("weight", T.LongType())])
    return rows.select(*kept, "filled").mapInArrow(add, schema)


def with_place(rows: DataFrame, order: list) -> DataFrame:
    """Add ``place``, each row's number from 1 in the given order.

    Sorted rows are numbered within their partitions, which start where those before them end.
    """
    at = F.monotonically_increasing_id()    # partition number in the upper bits, row number in the lower 33
    rows = saved(rows.orderBy(*order).withColumn("at", at))
    part = F.shiftright("at", 33)
    starts, total = [], 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():    # a row for each partition
        starts.append((r.part, total))
        total += r["count"]
    table = rows.sparkSession.createDataFrame(starts, "part long, start long")
    return (rows.withColumn("part", part).join(F.broadcast(table), "part")
            .withColumn("place", F.col("start") + F.col("at").bitwiseAND(F.lit(2 ** 33 - 1)) + 1).drop("part", "at", "start"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the rows with ``least_words`` words or more are drawn, those with the highest scores;
    ``rank`` counts them from 1 and is null for all others.  Equal scores rank by id, and rows that are equal
    in both in any order.

    Null and empty texts have no runs and weigh 0.  Repeated rows count as they stand; as the noise depends
    on the id, equal rows get equal scores.  Rows without an id share one noise and rank last among equal
    scores.  An empty target favours no bucket that the corpus fills.  Other columns are not read.
    """
    text = lambda df, c: F.col(f"`{c}`").cast("string").alias("text")
    rows = saved(with_buckets(docs.select(F.col(f"`{id_col}`").alias("id"), text(docs, text_col)), run_words, buckets).drop("text"))
    wanted = with_buckets(target.select(text(target, target_text_col)), run_words, buckets)
    weighed = with_weight(rows, gains_of(histogram(rows, buckets), histogram(wanted, buckets)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = weighed.select("id", "n_features", "weight", (F.col("n_words") >= least_words).alias("fits"),
                            (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"))
    fitting = rows.where(F.col("n_words") >= least_words).count()
    placed = with_place(scored, [F.desc("fits"), F.desc("score"), F.asc_nulls_last("id")])
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= fitting * percent // 100, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw the documents that read most like the benchmark's texts."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return resample(read("documents"), read("benchmark"))
