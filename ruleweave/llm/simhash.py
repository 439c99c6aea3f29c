"""Near copies by 64-bit similarity fingerprints, compared exactly in tiles.

Each text's fingerprint is the bitwise majority of the hashes of its word shingles.  Distinct
fingerprints are packed into tiles that share a number of set bits; two fingerprints that differ in
at most ``max_bits`` bits also differ by at most that much in their number of set bits, so only
tiles within that distance are compared, with exclusive-or and bit counts over whole tiles.  A pair
of tiles yields the links of a spanning forest, never all pairs of a large group.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import add_columns, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE_ROWS = 8_192
STRIPE_ROWS = 32    # rows of a tile that are compared at once with the whole other tile


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint: a bit is set if over half the shingle hashes have it."""
    words = text.encode().lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= words_each:
        hashes = [xxhash.xxh64_intdigest(line, HASH_SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b - 1], HASH_SEED)
                  for a, b in zip([0] + ends, ends[words_each - 1:])]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = np.add.reduce(bits, axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", words_each: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) to every row; null texts count as empty and get 0."""
    def prepare():
        return lambda texts: [pa.array([fingerprint(t, words_each) for t in texts], pa.int64())]
    return add_columns(docs, "fingerprint long", prepare, text_col)


def tile_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs (into a, into b) that connect all fingerprints within ``max_bits``, without cycles."""
    root = np.arange(len(a) + len(b))
    links = []
    for start in range(0, len(a), STRIPE_ROWS):
        near = np.bitwise_count(a[start:start + STRIPE_ROWS, None] ^ b[None, :]) <= max_bits
        if not near.any():
            continue
        i, j = np.nonzero(near)
        i += start
        apart = root[i] != root[len(a) + j]
        i, j = i[apart], j[apart]
        _, first = np.unique(root[i] * len(root) + root[len(a) + j], return_index=True)
        for x, y in zip(i[first].tolist(), j[first].tolist()):
            p, q = x, len(a) + y
            while root[p] != p:
                p = root[p]
            while root[q] != q:
                q = root[q]
            if p != q:
                root[max(p, q)] = min(p, q)
                links.append((x, y))
        while (root[root] != root).any():
            root = root[root]
    return links


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``u``, ``v``) between the ids of distinct fingerprints that lie within ``max_bits``.

    ``nodes`` has a unique ``fingerprint`` and an ``id`` in each row.
    """
    ones = nodes.withColumn("ones", F.bit_count("fingerprint").cast("int"))
    # At most 65 rows: how many tiles the fingerprints of each number of set bits fill.
    tiles = {r.ones: -(-r["count"] // tile_rows) for r in ones.groupBy("ones").count().collect()}
    if not tiles:
        return nodes.select(F.col("id").alias("u"), F.col("id").alias("v"))
    count_of = F.create_map(*[F.lit(x) for kv in tiles.items() for x in kv])
    packed = (ones.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), count_of[F.col("ones")]).cast("int"))
              .groupBy("ones", "tile").agg(F.collect_list(F.struct("fingerprint", "id")).alias("rows")))
    # Each tile goes to every tile with as many or up to max_bits more set bits, itself included.
    partner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(max_bits)),
        lambda d: F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(max(tiles.values()) - 1)),
                     lambda t: (t < F.coalesce(count_of[F.col("ones") + d], F.lit(0)))
                     & ((d > 0) | (t >= F.col("tile")))),
            lambda t: F.struct((F.col("ones") + d).alias("ones"), t.alias("tile"))))))
    left = (packed.select(partner.alias("to"), F.col("rows").alias("left"))
            .select(F.col("to.ones").alias("ones"), F.col("to.tile").alias("tile"), "left"))
    pairs = left.join(packed.withColumnRenamed("rows", "right"), ["ones", "tile"]).select("left", "right")

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                (fa, ia), (fb, ib) = [[x.values.field(n).to_numpy(zero_copy_only=False) for n in (0, 1)]
                                      for x in (batch.column(0)[k], batch.column(1)[k])]
                found = tile_links(fa.view(np.uint64), fb.view(np.uint64), max_bits)
                found = [(int(ia[x]), int(ib[y])) for x, y in found if ia[x] != ib[y]]
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()),
                                                  pa.array([y for _, y in found], pa.int64())], names=["u", "v"])

    return pairs.mapInArrow(compare, "u long, v long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked id, the smallest id reachable over ``links`` (``u``, ``v``): (``id``, ``least``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour that it knows.  Both need only minimums per node and a
    join, so that no group is gathered anywhere; the number of steps grows with the logarithm of
    the longest chain.
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = saved(df.distinct())
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    down = lambda df: df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, state = settled(down(links))
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = down(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = settled(down(near.union(least)))
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("least"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and ``component_id`` is the smallest
    id reachable over links, the document itself included.  Null and empty texts have fingerprint 0
    and link like any other.  Repeated rows stay.  A row without an id makes no links; it takes the
    component of documents with the same fingerprint, or null where there is none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    prints = saved(fingerprints(rows, "text", words_each).select("id", "fingerprint"))
    nodes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    linked = smallest_reachable(near_links(nodes, max_bits))
    component = nodes.join(linked, "id", "left").select(
        "fingerprint", F.coalesce("least", "id").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (as 16 hex digits) and near-copy component of every document."""
    found = near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
