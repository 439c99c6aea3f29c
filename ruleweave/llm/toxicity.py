"""Scores texts for toxicity with gradient-boosted trees over a few dense features.

The features describe how a text is written: how dense words of a learned lexicon are, how near
they stand to words of address, and how often it shouts, punctuates or disguises letters.  The
lexicon, the trees and an isotonic calibration are learned from labelled rows, each from a part of
its own, so that none is fitted on what another has already seen.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import add_columns, saved, without

TRAINING_ROWS = 20_000      # labelled rows that a model learns from at most
LEXICON_TERMS = 5_000       # terms kept, those that tell the classes apart best
LEAST_EVIDENCE = 20.0       # log-likelihood ratio that a term needs
STEMS = range(4, 7)         # lengths of word beginnings that are terms as well
NEAR_WORDS = 5              # words between a word of address and a lexicon word
THRESHOLD = 0.3
PIECE_CHARS = 100_000       # text searched for words at a time
# Parts that each class's rows are dealt to in turn: 0 and 1 for the lexicon, 2 and 3 for the trees, 4 for the calibration.
PARTS = [2, 4, 0, 3, 1]

# Words that address a reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine ihr euch sie tu toi te ton ta vous votre "
                    "tú ti tus usted ustedes vosotros".split())
WORD = re.compile(r"[^\W_]+(?:[*@$!_][^\W_]+)*")
CUT = re.compile(r"[^\w*@$!]")   # stands neither in a word nor in a disguised one
DISGUISED = re.compile(r"[^\W\d_][*@$!_0-9]+[^\W\d_]|([^\W\d_])\1\1")

FEATURES = ["lexicon_density", "lexicon_weight", "lexicon_hits", "strongest", "stem_density", "stem_hits",
            "near_address", "address_density", "capitals", "shouted_words", "exclamations", "punctuation",
            "disguised", "length"]


def terms_of(words: set[str]) -> set[str]:
    """Lexicon terms of a set of words: the words and, marked with a star, their beginnings."""
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE_CHARS``, cut where neither a word nor a disguise can stand."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + PIECE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def features_of(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``; all 0 for a text without words.

    Of a long text, only numbers are kept from one piece to the next.
    """
    n = letters = shouted = disguised = capitals = 0
    strongest = 0.0
    whole, stems, hits, address = array("d"), array("d"), array("q"), array("q")
    for piece in pieces(text):
        words = WORD.findall(piece)
        lower = [w.lower() for w in words]
        weight: dict[str, tuple[float, float]] = {}
        for w in set(lower):
            word = lexicon.get(w, 0.0)
            stem = max([lexicon.get(w[:k] + "*", 0.0) for k in STEMS if len(w) > k], default=0.0)
            if word or stem:
                weight[w] = (word, stem)
        here = [i for i, w in enumerate(lower) if w in weight] if weight else []
        found = [weight[lower[i]] for i in here]
        whole.extend([a for a, _ in found if a])
        stems.extend([b for _, b in found if b])
        strongest = max([strongest, *map(max, found)])
        hits.extend([n + i for i in here])
        address.extend([n + i for i, w in enumerate(lower) if w in ADDRESS])
        n += len(words)
        letters += sum(map(len, words))
        shouted += sum(len(w) > 2 and w.isupper() for w in words)
        capitals += sum(map(str.isupper, piece))
        disguised += len(DISGUISED.findall(piece))
    if not n:
        return [0.0] * len(FEATURES)
    near = 0
    if hits and address:
        at = np.searchsorted(address, hits)
        places = np.array([-10**9, *address, 10**9])
        near = int((np.minimum(np.array(hits) - places[at], places[at + 1] - np.array(hits)) <= NEAR_WORDS).sum())
    return [len(whole) / n, sum(whole) / n, np.log1p(len(whole)), strongest,
            len(stems) / n, np.log1p(len(stems)), near / n, len(address) / n,
            capitals / letters, shouted / n, text.count("!") / n, sum(map(text.count, ".,;:?!")) / n,
            disguised / n, np.log1p(n)]


def add_features(docs: DataFrame, lexicon: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``features`` (array of double) to every row."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def prepare():
        known = sent.value
        return lambda texts: [pa.array([features_of(t, known) for t in texts], pa.list_(pa.float64()))]
    return add_columns(docs, "features array<double>", prepare, text_col)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic texts (``toxic`` = 1) hold far more often than others, with their log odds.

    Counts the labelled texts that hold each term, each distinct text once.
    """
    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(terms_of({w.lower() for piece in pieces(text) for w in WORD.findall(piece)}))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string())] + [pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0)],
                names=["term", "bad", "good"])

    texts = labelled.select("text", "toxic").dropDuplicates(["text"])
    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = total.get(1, 0), total.get(0, 0)
    if not bad or not good:
        return {}
    terms = (texts.mapInArrow(count, "term string, bad long, good long").groupBy("term")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    share = (F.col("bad") + F.col("good")) / (bad + good)
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / (of * share))).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), bad) + part(F.col("good"), good)
                    + part(bad - F.col("bad"), bad * (1 - share) / share)
                    + part(good - F.col("good"), good * (1 - share) / share))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    best = (terms.where("good + bad < " + str(bad + good)).select("term", odds.alias("odds"), evidence.alias("evidence"))
            .where((F.col("odds") > 1) & (F.col("evidence") >= LEAST_EVIDENCE))
            .orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS))
    return {r.term: r.odds for r in best.collect()}


@dataclass
class ToxicityModel:
    """A lexicon, trees and a calibration; without trees every text gets the ``rate``."""
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity`` (0 to 1, higher: likelier toxic) to every row.

        Null texts count as empty, and empty texts are scored like others.  Equal texts get equal
        scores.  An existing column of that name is replaced, all others stay.
        """
        kept = [F.col(f"row.`{c}`").alias(c) for c in without(docs, ["toxicity"])]
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.rate)).select(*without(docs, ["toxicity"]), "toxicity")
        # The row travels as one column, so that no column of it can clash with the models' own.
        rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
        raw = self.raw_scores(add_features(rows, self.lexicon))
        return self.calibration.transform(raw).select(*kept, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
                                                      .alias("toxicity"))

    def raw_scores(self, featured: DataFrame) -> DataFrame:
        made = self.trees.transform(featured.withColumn("features", array_to_vector("features")))
        return made.withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "probability", "rawPrediction")


def dealt(rows: DataFrame, most: int) -> DataFrame:
    """Add ``part`` to the ``most`` first rows by ``order``, so that lexicon, trees and calibration all see both classes.

    A class of one or two documents can't be divided: its rows go to all three.
    """
    orders: dict[int, list[int]] = {}
    for r in rows.select("toxic", "order").distinct().orderBy("order", "toxic").limit(most).collect():
        orders.setdefault(r.toxic, []).append(r.order)
    parts = [(toxic, order, part) for toxic, found in orders.items() for i, order in enumerate(sorted(found))
             for part in ([PARTS[i % len(PARTS)]] if len(found) > 2 else PARTS[:3])]
    table = rows.sparkSession.createDataFrame(parts, "toxic int, order long, part int")
    return rows.join(F.broadcast(table), ["toxic", "order"])


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    At most ``training_rows`` rows are used, those whose ids hash lowest.  If the rows show only one
    class, or none, every text is given the share of toxic rows.
    """
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    rows = labelled.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"), order.alias("order"))
    rows = dealt(saved(rows), training_rows)
    lexicon = learn_lexicon(rows.where("part < 2"))
    featured = saved(add_features(rows.where("part >= 2"), lexicon).select(
        "doc_id", "part", F.col("toxic").cast("double").alias("label"), "features").coalesce(4))
    seen = {(r.held, r.label): r["count"] for r in
            featured.groupBy((F.col("part") == 4).alias("held"), "label").count().collect()}
    total = sum(seen.values())
    rate = sum(n for (_, label), n in seen.items() if label) / total if total else 0.0
    if len(seen) < 4:  # the rows show one class at most
        return ToxicityModel(lexicon, None, None, rate)
    vectors = featured.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, subsamplingRate=1.0, seed=7).fit(
        vectors.where("part < 4"))
    model = ToxicityModel(lexicon, trees, None, rate)
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(
        model.raw_scores(featured.where("part = 4")))
    return model


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of the ids, from which no labels are learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks, without the held-out quarter.

    Labels without an id or a mark are left out; of several marks for a document, toxic wins.
    """
    marks = (labels.where("doc_id is not null and toxic is not null").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64(F.lit("rows"), "doc_id"), "doc_id").limit(training_rows))
    # The marks are at most training_rows pairs of numbers, so they can go to every task.
    return fit(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"), training_rows)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it reaches the threshold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                    (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
