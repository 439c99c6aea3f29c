"""Scores texts with a hashed maximum-entropy language model.

A token's probability is that of its class after the classes before it, times that of the token
within its class.  Classes are the most frequent words and common word endings.  Class probabilities
come from a softmax over hashed features of the three classes before: each of them, skipping those
between, and the last two together.  Within a class the only feature is the word itself, whose
maximum-entropy solution is its smoothed share of the class.

Word counts and class sequences are counted over all training texts.  There are at most
``CONTEXTS * CLASSES`` different class sequences, so each gradient round reads a table whose size
doesn't grow with the texts, yet gives the gradient over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import saved, slices

CLASSES = 64
WORD_CLASSES = 24               # classes of one frequent word each
ENDING_CLASSES = 34             # classes of one common ending each; other endings share the rest
SYMBOLS = CLASSES + 1           # a class, or the place before a text's first token
CONTEXTS = SYMBOLS ** 3
BUCKETS = 8_192                 # rows of weights that features are hashed to
FREQUENT_WORDS = 500_000        # words whose counts every task holds; the others are joined
ROUNDS = 8                      # gradient updates
GRADIENT_TASKS = 8              # tasks of a round; each returns one gradient
SMOOTHING = 0.1
SLICE_BYTES = 2_000_000

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
BYTE_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15       # an odd number, so that its powers can be undone
END = np.uint64(0xE5D0F7E47)    # hash and ending of the token that closes each text
END_CODE = 0


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse, modulo 2^64."""
    out = []
    for base in (STEP, pow(STEP, -1, 2**64)):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


@dataclass
class Tokens:
    """Tokens of many texts in a row: word hash, code of the last two bytes, and each text's range."""
    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Lower-case (A-Z) words between white space, and an end token after each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    at = offsets - offsets[0]
    first = np.zeros(len(raw) + 1, bool)    # the first byte of each text, and the end
    first[at] = True
    word = np.append(IN_WORD[raw], False)
    before = np.append(False, word[:-1])
    starts = np.flatnonzero(word & (~before | first))
    ends = np.flatnonzero(before & (~word | first))
    low = LOWER[raw]
    up, down = powers(1 << max(10, len(raw).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[low] * up[:len(raw)], dtype=np.uint64))
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(29)
    last = low[ends - 1].astype(np.int32) if len(ends) else np.zeros(0, np.int32)
    second = np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0) if len(ends) else last
    # Each text's end token comes after its words, so words move on by the number of texts before.
    words = np.searchsorted(starts, at)
    bounds = words + np.arange(len(at))
    hashes = np.full(bounds[-1], END, np.uint64)
    endings = np.full(bounds[-1], END_CODE, np.int32)
    place = np.arange(len(starts)) + np.repeat(np.arange(len(at) - 1), np.diff(words))
    hashes[place] = h
    endings[place] = last * 256 + second
    return Tokens(hashes, endings, bounds)


@dataclass
class Classes:
    """Which class each token belongs to, and how many tokens and words each class has."""
    word_hashes: np.ndarray             # sorted; their classes are in word_classes
    word_classes: np.ndarray
    of_ending: np.ndarray
    tokens: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES))
    words: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES))

    def of(self, t: Tokens) -> np.ndarray:
        found = self.of_ending[t.endings]
        if len(self.word_hashes):
            i = np.minimum(np.searchsorted(self.word_hashes, t.hashes), len(self.word_hashes) - 1)
            found = np.where(self.word_hashes[i] == t.hashes, self.word_classes[i], found)
        return found


def contexts_of(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for the three classes before each token of its text."""
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    code = np.zeros(len(classes), np.int64)
    for back in (1, 2, 3):
        earlier = np.full(len(classes), CLASSES)
        earlier[back:] = classes[:-back] if back < len(classes) else earlier[back:]
        code = code * SYMBOLS + np.where(place >= back, earlier, CLASSES)
    return code


def features_of(contexts: np.ndarray) -> np.ndarray:
    """Rows of weights that are active in each context: bias, three single classes, the last two."""
    one, two, three = contexts // SYMBOLS**2, contexts // SYMBOLS % SYMBOLS, contexts % SYMBOLS
    kinds = [np.zeros_like(one), one, two, three, one * SYMBOLS + two]
    mixed = [(k * 8 + i + 1) * 0x9E3779B1 % 2**32 * BUCKETS >> 32 for i, k in enumerate(kinds)]
    return np.stack(mixed, 1)


def class_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log probability of each class in each context."""
    logits = sum(weights[features[:, i]] for i in range(features.shape[1]))
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def add_rows(total: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``total`` at its place; places may repeat."""
    order = np.argsort(places, kind="stable")
    found, first = np.unique(places[order], return_index=True)
    total[found] += np.add.reduceat(rows[order], first)


def count_words(texts: DataFrame) -> DataFrame:
    """Count of every token (``hash``, ``n``, ``ending``) over all texts."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                t = tokens_of(part.column(0))
                h, first, n = np.unique(t.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n), pa.array(t.endings[first])],
                                                 names=["hash", "n", "ending"])
    return (texts.select("text").mapInArrow(count, "hash long, n long, ending int")
            .groupBy("hash").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))


def choose_classes(words: DataFrame, frequent: pa.Table) -> Classes:
    """Give the most frequent words and endings classes of their own."""
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    counts, endings = frequent["n"].to_numpy(), frequent["ending"].to_numpy()
    top = np.argsort(-counts, kind="stable")[:WORD_CLASSES]
    tokens, kinds = np.zeros(65_536), np.zeros(65_536)
    for r in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r.ending], kinds[r.ending] = r.n, r.words    # at most 65,536 rows
    np.subtract.at(tokens, endings[top], counts[top])
    np.subtract.at(kinds, endings[top], 1)
    shared = WORD_CLASSES + ENDING_CLASSES
    of_ending = shared + np.arange(65_536) // 256 % (CLASSES - shared)
    common = np.argsort(-tokens, kind="stable")[:ENDING_CLASSES]
    of_ending[common] = WORD_CLASSES + np.arange(ENDING_CLASSES)
    order = np.argsort(hashes[top])
    made = Classes(hashes[top][order], order.astype(np.int64), of_ending)
    np.add.at(made.tokens, of_ending, tokens)
    np.add.at(made.words, of_ending, kinds)
    made.tokens[:len(top)] = counts[top]
    made.words[:len(top)] = 1
    return made


def count_sequences(texts: DataFrame, classes: Classes) -> DataFrame:
    """Count of every (``context``, ``class``) over all texts."""
    def count(batches):
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                t = tokens_of(part.column(0))
                c = classes.of(t)
                held.append((contexts_of(c, t.bounds) * CLASSES + c).astype(np.int32))
                if sum(map(len, held)) > 5_000_000:
                    yield totals(held)
                    held = []
        if held:
            yield totals(held)

    def totals(held):
        code, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], names=["code", "n"])
    return texts.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def train(sequences: DataFrame) -> np.ndarray:
    """Weights after ``ROUNDS`` updates, each from the gradient over all counted sequences.

    A weight's gradient is how often its feature and class met, less how often the model expects
    them to; dividing by the larger of the two gives steps of a fitting size.
    """
    parts = saved(sequences.repartition(GRADIENT_TASKS, F.floor(F.col("code") / CLASSES))).coalesce(GRADIENT_TASKS)
    weights = np.zeros((BUCKETS, CLASSES), np.float32)

    def sums(weights: np.ndarray | None):
        """Each task's sum over its sequences: expected counts, or observed ones without weights."""
        def run(batches):
            rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
            total = np.zeros((BUCKETS, CLASSES), np.float64)
            if rows:
                code, n = (np.concatenate(x) for x in zip(*rows))
                context, inverse = np.unique(code // CLASSES, return_inverse=True)
                for s in range(0, len(context), 20_000):
                    features = features_of(context[s:s + 20_000].astype(np.int64))
                    here = (inverse >= s) & (inverse < s + 20_000)
                    seen = np.zeros((len(features), CLASSES), np.float32)
                    seen[inverse[here] - s, code[here] % CLASSES] = n[here]
                    if weights is not None:
                        seen = np.exp(class_log_probabilities(weights, features)) * seen.sum(1, keepdims=True)
                    for i in range(features.shape[1]):
                        add_rows(total, features[:, i], seen)
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], names=["total"])
        # At most GRADIENT_TASKS rows of two megabytes each.
        found = parts.mapInArrow(run, "total binary").collect()
        return sum(np.frombuffer(r.total, np.float32).reshape(BUCKETS, CLASSES).astype(np.float64) for r in found)

    observed = sums(None)
    for _ in range(ROUNDS):
        expected = sums(weights)
        weights = weights + (0.5 * (observed - expected) / (np.maximum(observed, expected) + 1)).astype(np.float32)
    return weights


def score_texts(docs: DataFrame, training: Column | str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text with a model of the rows for which ``training`` holds.

    Returns the id, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by smoothed word frequencies alone) and ``score``, both log10
    probabilities of the text with its end.  Null and empty texts have the end token only.  Where
    ``training`` is null the row is learned from.  Repeated rows count and are scored each.  Without
    training rows all tokens are unknown.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       F.coalesce(F.expr(training) if isinstance(training, str) else training, F.lit(True)).alias("trained_on"))
    seen = rows.where("trained_on")
    words = saved(count_words(seen))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toArrow()
    classes = choose_classes(words, frequent)
    weights = train(count_sequences(seen, classes))
    order = np.argsort(frequent["hash"].to_numpy().view(np.uint64))
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((classes, weights, frequent["hash"].to_numpy().view(np.uint64)[order],
                                         frequent["n"].to_numpy()[order]))
    base_divisor = np.log10(total + SMOOTHING * (distinct + 1))

    def score(batches):
        classes, weights, known, counts = sent.value
        class_divisor = np.log10(classes.tokens + SMOOTHING * (classes.words + 1))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                t = tokens_of(part.column(1))
                size = np.diff(t.bounds)
                row = np.repeat(np.arange(len(size)), size)
                c = classes.of(t)
                context, inverse = np.unique(contexts_of(c, t.bounds), return_inverse=True)
                of_class = class_log_probabilities(weights, features_of(context))[inverse, c] / np.log(10)
                h, inverse = np.unique(t.hashes, return_inverse=True)
                i = np.minimum(np.searchsorted(known, h), max(0, len(known) - 1))
                held = known[i] == h if len(known) else np.zeros(len(h), bool)
                logs = np.where(held, np.log10((counts[i] if len(known) else 0) + SMOOTHING), 0.0)[inverse]
                rare = ~held[inverse]
                per_row = lambda x: pa.array(np.bincount(row, x, len(size)))
                ends = np.append(0, np.cumsum(np.bincount(row, rare, len(size)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(size.astype(np.int64)),
                     per_row(~rare).cast(pa.int64()), per_row(logs), per_row(of_class - class_divisor[c]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(t.hashes[rare].view(np.int64)))],
                    names=["id", "trained_on", "n_tokens", "n_known", "logs", "of_class", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    partly = saved(rows.mapInArrow(score, f"id {id_type}, trained_on boolean, n_tokens long, n_known long, "
                                          "logs double, of_class double, rare array<bigint>")
                   .withColumn("row", F.monotonically_increasing_id()))
    # Tokens outside the frequent words get their counts by a join; none of them is a hot key.
    others = (partly.select("row", F.explode("rare").alias("hash")).join(words.select("hash", "n"), "hash", "left")
              .groupBy("row").agg(F.count("n").alias("more_known"),
                                  F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return partly.join(others, "row", "left").select(
        F.col("id").alias(id_col), "trained_on", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(base_divisor)).alias("base_score"), (logs + F.col("of_class")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
