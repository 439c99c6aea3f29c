"""Finds credentials in whole texts with SQL functions alone.

Three patterns mark a credential by themselves: an assignment to a secret's name, an access key
identifier and a long hexadecimal run.  Other parts are weak: a user or client identifier, a
service address and a bare random-looking string are all common in harmless text.  They are joined
by their places: a weak part is reported only if a part that complements it lies within the same
scope of ``SCOPE`` characters, since an address, an identifier and a secret together open a door.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import without

SCOPE = 200         # most characters between two parts of one credential
BLOCK = 256         # items of an array that are walked over together
PAGE = 4_096        # characters of a text that are searched for places together

# Kind, pattern (Java), the group whose length counts and the least length.  Runs that must have a
# least length and can't hide a later match have it in the pattern.
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("identifier", r"""(?i)\b(?:user(?:name|_?id)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 0),
    ("endpoint", r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]{3,}""", 0, 0),
    ("bare", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
]
KINDS = [k for k, *_ in STRONG + WEAK]
# What a match must hold, anywhere in it, to look random.
HOLDS = {"bare": ["[0-9]", "[A-Z]", "[a-z]"]}
# The role that each kind plays in a credential; parts of different roles complement each other.
ROLES = {"assign": "secret", "hex": "secret", "bare": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}
SPAN = "struct<start:int,kind:int,end:int>"


def scan(items: Column, state: Column, step: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column],
         kind: str) -> Column:
    """Walk over an array: ``out`` of the state before each item and the item, as an array of ``kind``.

    Results are gathered in blocks, as an array that grows item by item would be copied for each of them.
    """
    none = lambda of: F.array().cast(f"array<{of}>")
    # As the element of an array, the items are worked out once, not for each block.
    blocks = F.transform(F.array(items), lambda held: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(held) / BLOCK).cast("int")), lambda i: F.slice(held, i * BLOCK + 1, BLOCK)))[0]

    def through(acc, block):
        return F.aggregate(
            block, F.struct(acc["state"].alias("state"), none(kind).alias("out")),
            lambda a, x: F.struct(step(a["state"], x).alias("state"), F.concat(a["out"], F.array(out(a["state"], x))).alias("out")),
            lambda a: F.struct(a["state"].alias("state"), F.concat(acc["out"], F.array(a["out"])).alias("out")))
    return F.aggregate(blocks, F.struct(state.alias("state"), none(f"array<{kind}>").alias("out")), through,
                       lambda acc: F.flatten(acc["out"]))


def spans_of(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Places of one pattern's matches, as an array of (start, kind, end) in characters.

    Splitting at the matches gives the stretches between them, and the running sum of the lengths of
    stretches and matches gives every place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def kept(m: Column) -> Column:
        fits = F.length(F.regexp_extract(m, pattern, group) if group else m) >= least
        for held in HOLDS.get(KINDS[kind], []):
            fits &= m.rlike(held)
        return fits
    steps = F.zip_with(between, found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"), kept(m).alias("kept")))
    places = scan(steps, F.lit(0), lambda at, s: at + s["gap"] + s["size"],
                  lambda at, s: F.when(s["kept"], F.struct((at + s["gap"]).alias("start"), F.lit(kind).alias("kind"),
                                                           (at + s["gap"] + s["size"]).alias("end"))), SPAN)
    return F.when(text.rlike(pattern), F.filter(places, lambda s: s.isNotNull())).otherwise(F.array().cast(f"array<{SPAN}>"))


def beside(parts: Column, forward: bool) -> Column:
    """The parts that have a complement within ``SCOPE`` characters before them, or after them if not ``forward``.

    This joins the intervals of a text by a sweep over their borders in order of place: where a part
    opens, the last border that each other role closed is its nearest complement.
    """
    sign = 1 if forward else -1
    opens, closes = ("start", "end") if forward else ("end", "start")
    border = lambda p, name, is_open: F.struct((p[name] * sign).alias("at"), F.lit(is_open).alias("opens"), p.alias("part"))
    borders = F.array_sort(F.concat(F.transform(parts, lambda p: border(p, closes, 0)),
                                    F.transform(parts, lambda p: border(p, opens, 1))))
    role = lambda b: F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), b["part"]["kind"] + 1)
    roles = sorted(set(ROLES.values()))

    def close(last, b):
        return F.struct(*[F.when((b["opens"] == 0) & (role(b) == r), b["at"]).otherwise(last[r]).alias(r) for r in roles])

    def linked_part(last, b):
        near = F.lit(False)
        for r in roles:
            near |= (role(b) != r) & F.coalesce(b["at"] - last[r] <= SCOPE, F.lit(False))
        return F.when((b["opens"] == 1) & near, b["part"])
    nowhere = F.struct(*[F.lit(None).cast("int").alias(r) for r in roles])
    return F.filter(scan(borders, nowhere, close, linked_part, SPAN), lambda p: p.isNotNull())


def linked(parts: Column) -> Column:
    """The strong parts and the weak ones with a complement in their scope, sorted by place."""
    strong = F.filter(parts, lambda p: p["kind"] < len(STRONG))
    found = F.array_sort(F.concat(strong, beside(parts, True), beside(parts, False)))
    # Parts found on both sides stand next to each other now.
    return F.transform(F.array(found), lambda held: F.filter(held, lambda p, i: (i == 0) | (p != F.get(held, i - 1))))[0]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, kind, end) sorted by place.

    ``kind`` indexes ``KINDS``; places count characters, the end is exclusive.  Null and empty texts
    have no secrets.  An existing column of that name is replaced, all others stay.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in without(docs, ["secrets"])]
    every = [spans_of(text, i, p, g, n) for i, (_, p, g, n) in enumerate(STRONG + WEAK)]
    parts = docs.select(*kept, F.array_sort(F.concat(*every)).alias("secrets"))
    weak = F.exists("secrets", lambda p: p["kind"] >= len(STRONG))
    return parts.withColumn("secrets", F.when(weak, linked(F.col("secrets"))).otherwise(F.col("secrets")))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; rows without secrets stay as they are."""
    found = find_secrets(docs, text_col)
    text = F.col(f"`{text_col}`")
    # The text is cut into pages, as finding a place within a string takes time in proportion to the place.
    pages = F.transform(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)), lambda page, i: F.struct(
        (i * PAGE).alias("start"), F.lit(-1).alias("kind"), (i * PAGE).alias("end"), page.alias("page")))
    last = F.array(F.struct(F.length(text).alias("start"), F.lit(-1).alias("kind"), F.length(text).alias("end"), F.lit("").alias("page")))
    marks = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                                      F.lit("").alias("page")))

    def turn(now, x):
        is_page = x["kind"] < 0
        return F.struct(F.greatest(now["at"], x["end"]).alias("at"), F.when(is_page, x["start"]).otherwise(now["start"]).alias("start"),
                        F.when(is_page, x["page"]).otherwise(now["page"]).alias("page"))

    def piece(now, x):
        """The text since the last secret or page, then the mark; secrets that overlap get one mark."""
        kept = F.substring(now["page"], now["at"] - now["start"] + 1, F.greatest(x["start"] - now["at"], F.lit(0)))
        return F.concat(kept, F.when((x["kind"] >= 0) & (x["start"] >= now["at"]), F.lit(mark)).otherwise(F.lit("")))
    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("start"), F.lit("").alias("page"))
    cut = F.array_join(scan(F.array_sort(F.concat(pages, marks, last)), begin, turn, piece, "string"), "")
    clean = F.when(F.size("secrets") > 0, cut).otherwise(text)
    return found.withColumn(text_col, clean).select(*[f"`{c}`" for c in without(docs, ["secrets"])])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < len(STRONG))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
