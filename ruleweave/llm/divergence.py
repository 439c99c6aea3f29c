"""Audits how the sources of a corpus differ in their words, language by language.

A translate table lowers letters and blanks everything that separates words in one pass, so that
splitting at blanks gives the terms.  A counter for each document yields how often each term occurs and
in how many documents; both are added up in the tasks before any row is shuffled.  A group's share of
a term is smoothed and scaled to whole numbers, so that all results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruleweave.llm.frames import saved, slices, small

LEAST_DOCUMENTS = 3         # documents of its language that must hold a term
SCALE = 1_000_000_000       # a share of one
TOP_TERMS = 200             # terms listed for each source
HELD_TERMS = 300_000        # counts that a task holds before it hands them on
PIECE_BYTES = 1_000_000     # text split at a time
BLOCK_ROWS = 1_000_000      # shares that one task compares between sources
CELLS = 1_000_000           # shares compared at a time

# Letters as they are, A-Z lowered, all of other alphabets kept, every other byte a blank.
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a text, which is split piece by piece."""
    line, seen, start = text.translate(LETTERS), Counter(), 0
    while start < len(line):
        end = line.find(b" ", start + PIECE_BYTES)
        end = len(line) if end < 0 else end
        seen.update(line[start:end].split())
        start = end
    return seen


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs``, the documents that hold the term."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0

        def handed_on():
            for (lang, source), (counts, docs) in held.items():
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(counts), pa.string()),
                     pa.array(list(counts.values()), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())],
                    names=["lang", "source", "term", "count", "docs"])
            held.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                for lang, source, text in zip(*[c.to_pylist() for c in part.columns]):
                    counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
                    seen = count_terms(text)
                    size -= len(counts)
                    for term, n in seen.items():
                        counts[term] += n
                    docs.update(seen.keys())
                    size += len(counts)
                    if size >= HELD_TERMS:
                        yield from handed_on()
                        size = 0
        yield from handed_on()

    found = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in a total over so many terms, times ``SCALE``, from 1 up."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(38,0)") * (count + 1), (total + terms).cast("decimal(38,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: for each two sources of a language, the divergence of their shares.

    The terms of a language fall into blocks.  In each block, all sources are compared in arrays.
    """
    blocks = shares.groupBy("lang").agg(F.call_function("div", F.count("*"), F.lit(BLOCK_ROWS)).alias("last"))
    known = groups.join(small(blocks), "lang", "left").withColumn("last", F.coalesce("last", F.lit(0)))
    left = (shares.join(small(blocks), "lang")
            .select("lang", F.pmod(F.xxhash64("term"), F.col("last") + 1).alias("block"), "source", "term", "p"))
    right = known.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"), "source", "unseen")

    def compare(found: pa.Table, sources: pa.Table) -> pa.Table:
        names, n = sources["source"].to_pylist(), sources.num_rows
        unseen = sources["unseen"].to_numpy()
        place = {s: i for i, s in enumerate(names)}
        row = np.array([place[s] for s in found["source"].to_pylist()], int)
        terms = found["term"].combine_chunks().dictionary_encode()
        column, p = np.asarray(terms.indices, dtype=int), found["p"].to_numpy()
        order = np.argsort(column, kind="stable")
        row, column, p = row[order], column[order], p[order]
        sums, width = np.zeros((n, n), np.int64), max(1, CELLS // n)
        for first in range(0, len(terms.dictionary), width):
            a, b = np.searchsorted(column, [first, first + width])
            dense = np.repeat(unseen[:, None], min(width, len(terms.dictionary) - first), axis=1)
            dense[row[a:b], column[a:b] - first] = p[a:b]
            for i in range(n):
                sums[i] += ((dense[i] - dense) ** 2 // dense).sum(axis=1)
        i, j = np.nonzero(~np.eye(n, dtype=bool))
        lang = sources["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(i), pa.string()), "source": pa.array([names[x] for x in i], pa.string()),
                         "item": pa.array([names[x] for x in j], pa.string()), "value": sums[i, j]})

    pairs = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How each source differs from the other sources of its language, and in which terms from the language.

    ``part`` is ``pair`` for a comparison with the source that ``item`` names and ``term`` for a term that
    the source uses more than its language does; ``value`` is the divergence and ``rank`` its place, from 1,
    within the source and part.  Equal values rank by item.  Only terms that ``least_documents`` documents
    of the language hold are compared, and the ``top_terms`` first are listed.

    Null texts, languages and sources count as empty ones.  Repeated rows count as often as they stand.  A
    source without terms is compared like any other; a language with one source has no pairs, and an
    empty table gives no rows.  Other columns are not read.
    """
    read = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    rows = docs.select(read(lang_col).alias("lang"), read(source_col).alias("source"), read(text_col).alias("text"))
    term = Window.partitionBy("lang", "term")
    kept = saved(term_counts(rows).select(
        "lang", "source", "term", "count", F.sum("count").over(term).alias("in_lang"), F.sum("docs").over(term).alias("docs"),
        (F.min("source").over(term) == F.col("source")).cast("long").alias("first"))
        .where(F.col("docs") >= least_documents).drop("docs"))
    langs = kept.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0, ["total", "terms", "lang_total"])
                   .withColumn("unseen", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)))
    shares = kept.join(small(groups), ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    value = divergence(F.col("p"), F.col("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    pairs = source_sums(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the sources of the documents."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
