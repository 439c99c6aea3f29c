"""Finds passages of benchmark items in documents and cuts them out.

The items' words form one generalised suffix automaton, which every task builds from the broadcast
item texts.  A document's words stream through it while the length of the longest match is
tracked: a match of ``window`` words or more covers its last ``window`` words, and an item that is
shorter than a window covers its own words where it occurs whole.  Items that are too large for one
automaton are taken in blocks, and what each block finds in a document is merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.llm.frames import add_columns, saved, slices, texts_of, without

WINDOW_WORDS = 13
COVERAGE = 20           # a document counts as contaminated from one hit word in so many
DROP_COVERAGE = 2       # and is dropped from one hit word in so many
ITEM_CHARS = 4_000_000  # most item text that is broadcast to the tasks at once

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of words as they are, A-Z lowered, every other byte a space.
BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))

SPANS = "array<struct<first: int, last: int, longest: int>>"
SPAN_TYPE = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("longest", pa.int32())])
FOUND = ("n_words long, n_hit long, item_ids array<string>, "
         f"hits {SPANS}, text_left string")


def words_of(text: str) -> list[bytes]:
    """Lower-case (A-Z) words: runs of ASCII letters and digits and of all other characters."""
    return text.encode().translate(BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for w in words:
                last = self.extend(last, w)
        # Which items have the window that a state stands for, and which short items end there.
        self.items: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in texts:
            state = 0
            size = min(window, len(words))
            for i, w in enumerate(words):
                state = self.next[state][w]
                if i + 1 >= size:
                    at = self.shortest_with(state, size)
                    if size == window:
                        self.items.setdefault(at, set()).add(name)
                    else:
                        self.short.setdefault(at, []).append((size, name))
        # States whose match may end in a short item: links lead to shorter strings.
        self.ends_short: set[int] = set()
        if self.short:
            for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                if s in self.short or self.link[s] in self.ends_short:
                    self.ends_short.add(s)

    def copy_of(self, state: int, length: int, parent: int, word: bytes) -> int:
        """Split off the part of a state that holds its strings of up to ``length`` words."""
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        made = len(self.next) - 1
        self.link[state] = made
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = made
            parent = self.link[parent]
        return made

    def extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            fits = self.length[known] == self.length[last] + 1
            return known if fits else self.copy_of(known, self.length[last] + 1, last, word)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        made, p = len(self.next) - 1, last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = made
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[made] = q if self.length[q] == self.length[p] + 1 else self.copy_of(q, self.length[p] + 1, p, word)
        return made

    def shortest_with(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[set[str | None], list[list[int]]]:
        """Items with a window in the words, and the hit spans: first word, last word, longest match."""
        follow, link, length, window = self.next, self.link, self.length, self.window
        root = follow[0]
        state = matched = 0
        names: set[str | None] = set()
        spans: list[list[int]] = []
        for i, w in enumerate(words):
            if not state:
                state = root.get(w, 0)
                matched = 1 if state else 0
            else:
                to = follow[state].get(w)
                while to is None and state:
                    state = link[state]
                    matched = length[state]
                    to = follow[state].get(w)
                state, matched = (to, matched + 1) if to is not None else (0, 0)
            hit = 0
            if matched >= window:
                names |= self.items[self.shortest_with(state, window)]
                hit = window
            if state in self.ends_short:
                s = state
                while s > 0:
                    for size, name in self.short.get(s, ()):
                        if size <= matched:
                            names.add(name)
                            hit = max(hit, size)
                    s = link[s]
            if hit:
                first, longest = i - hit + 1, matched if matched >= window else hit
                while spans and spans[-1][0] >= first:  # the new span holds the one before
                    longest = max(longest, spans.pop()[2])
                if spans and spans[-1][1] >= first - 1:
                    spans[-1][1:] = [i, max(spans[-1][2], longest)]
                else:
                    spans.append([first, i, longest])
        return names, spans


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items as (id, text), in blocks of at most ``ITEM_CHARS`` characters; a longer item is a block."""
    block, size = [], 0
    texts = items.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").alias("text"))
    for r in texts.where("text <> ''").toLocalIterator():
        if block and size + len(r.text) > ITEM_CHARS:
            yield block
            block, size = [], 0
        block.append((r.id, r.text))
        size += len(r.text)
    yield block


def merged_spans(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, those that overlap or touch made one."""
    out: list[list[int]] = []
    for first, last, longest in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1:] = [max(out[-1][1], last), max(out[-1][2], longest)]
        else:
            out.append([first, last, longest])
    return out


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the spans of words and what stands between the words of a span."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last, _ in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join(kept) + text[at:]


def span_array(spans: list[list[list[int]]]) -> pa.Array:
    return pa.array([[{"first": a, "last": b, "longest": n} for a, b, n in x] for x in spans], pa.list_(SPAN_TYPE))


def described(texts: list[str], n_words: list[int], names: list[set[str | None]], spans: list[list[list[int]]]) -> list[pa.Array]:
    """The columns of ``FOUND`` for texts whose items and spans are known."""
    return [pa.array(n_words, pa.int64()), pa.array([sum(b - a + 1 for a, b, _ in x) for x in spans], pa.int64()),
            pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string())), span_array(spans),
            pa.array([without_spans(t, x) if x else None for t, x in zip(texts, spans)], pa.string())]


def find_in_blocks(docs: DataFrame, blocks: Iterator[list[tuple[str | None, str]]], window: int, text_col: str) -> DataFrame:
    """``find_passages`` for several blocks of items: each is looked for in all texts, one after another."""
    rows = saved(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
                 .withColumn("place", F.monotonically_increasing_id()))
    parts = None
    for block in blocks:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def prepare(sent=sent):
            automaton = ItemAutomaton(sent.value, window)

            def compute(texts: list[str]) -> list[pa.Array]:
                found = [automaton.scan(words_of(t)) for t in texts]
                return [pa.array([list(names) for names, _ in found], pa.list_(pa.string())),
                        span_array([spans for _, spans in found])]
            return compute
        part = add_columns(rows.select("place", "text"), f"names array<string>, spans {SPANS}", prepare)
        part = saved(part.where(F.size("spans") > 0).select("place", "names", "spans"))
        sent.unpersist()
        parts = part if parts is None else parts.union(part)
    found = parts.groupBy("place").agg(F.flatten(F.collect_list("names")).alias("names"),
                                       F.flatten(F.collect_list("spans")).alias("spans"))

    def merge(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                names = [set(x or ()) for x in part.column(2).to_pylist()]
                spans = [merged_spans([list(s.values()) for s in x or ()]) for x in part.column(3).to_pylist()]
                columns = described(texts, [len(words_of(t)) for t in texts], names, spans)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["row", *added])

    added = ["n_words", "n_hit", "item_ids", "hits", "text_left"]
    made = (rows.join(found, "place", "left").select("row", "text", "names", "spans")
            .mapInArrow(merge, T.StructType([rows.schema["row"], *T.StructType.fromDDL(FOUND)])))
    return made.select(*[F.col(f"row.`{c}`").alias(c) for c in without(docs, added)], *added)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside benchmark passages), ``item_ids`` (items found) and
    ``hits`` (spans of words with the longest match that covers words of them) to every row, and where
    there are hits ``text_left``, the text without them.

    Null and empty texts have no words.  Items without words never match; an item without an id
    covers words but is not listed.  Repeated items and rows count as they stand.  Columns of the
    added names are replaced, others stay.  Items of any total size are looked for; the texts are read
    once for each ``ITEM_CHARS`` characters of them.
    """
    blocks = item_blocks(items, item_id_col, item_text_col)
    first, second = next(blocks), next(blocks, None)
    if second is not None:
        return find_in_blocks(docs, chain([first, second], blocks), window, text_col)
    sent = docs.sparkSession.sparkContext.broadcast(first)

    def prepare():
        automaton = ItemAutomaton(sent.value, window)

        def compute(texts: list[str]) -> list[pa.Array]:
            n_words, names, spans = [], [], []
            for text in texts:
                words = words_of(text)
                found = automaton.scan(words)
                n_words.append(len(words))
                names.append(found[0])
                spans.append(found[1])
            return described(texts, n_words, names, spans)
        return compute

    return add_columns(docs, FOUND, prepare, text_col)


def contaminated(n_hit="n_hit", n_words="n_words"):
    return (F.col(n_hit) > 0) & (F.col(n_hit) * COVERAGE >= F.col(n_words))


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of contaminated documents; all other documents stay as they are.

    A document is contaminated if at least one word in 20 lies in a benchmark passage.  If it is
    half of the words or more, the document is little but benchmark text and is dropped.
    """
    found = find_passages(docs, items, text_col=text_col, **options)
    found = found.where(~contaminated() | (F.col("n_hit") * DROP_COVERAGE < F.col("n_words")))
    text = F.when(contaminated(), F.col("text_left")).otherwise(F.col(text_col))
    kept = without(docs, ["n_words", "n_hit", "item_ids", "hits", "text_left"])
    return found.withColumn(text_col, text).select(*[f"`{c}`" for c in kept])


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it comes from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
