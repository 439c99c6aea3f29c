"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample and then index every vector.  A query searches all trees
through one priority queue: leaves come in the order of how near the query lies to the planes that
part it from them, whichever tree they belong to.  The vectors of the visited leaves are candidates,
and their exact distances decide.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000    # vectors that the trees are grown on
TREES = 12
LEAVES = 250            # of each tree, about
SEARCHED = 0.9          # leaf entries that a query looks at, as a share of the number of vectors
LEAST_SEARCHED = 600    # and at least so many
CHUNK_ROWS = 20_000     # most vectors, and most queries, that meet in one group, about


@dataclass
class Tree:
    """Splits as arrays: a node's plane and its children; a negative child is leaf ``-child - 1``."""
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64) if len(self.planes) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(int)]
        return -at - 1


def grow(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """Split by planes between the means of two random groups until leaves are small."""
    planes, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        plane = split(sample[rows], rng) if len(rows) > leaf_rows else None
        if plane is None:
            leaves += 1
            here = -leaves
        else:
            here = len(planes)
            planes.append(plane[0])
            offsets.append(plane[1])
            children.append([0, 0])
            side = sample[rows] @ plane[0] > plane[1]
            todo += [(rows[~side], (here, 0)), (rows[side], (here, 1))]
        if parent:
            children[parent[0]][parent[1]] = here
    return Tree(np.array(planes).reshape(-1, max(1, sample.shape[1])), np.array(offsets), np.array(children).reshape(-1, 2), leaves)


def split(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float] | None:
    """A plane with rows on both sides, or none if the rows are equal."""
    some = rows[rng.choice(len(rows), min(len(rows), 400), replace=False)]
    a, b = some[rng.choice(len(some), 2, replace=False)]
    for _ in range(5):
        near_a = ((some - a) ** 2).sum(1) < ((some - b) ** 2).sum(1)
        if near_a.all() or not near_a.any():
            break
        a, b = some[near_a].mean(0), some[~near_a].mean(0)
    for plane, middle in ((a - b, (a + b) / 2), (rng.normal(size=rows.shape[1]), None)):
        shadow = rows @ plane
        at = float(middle @ plane) if middle is not None else float(np.median(shadow))
        if 0 < (shadow > at).sum() < len(rows):
            return plane / (size := np.linalg.norm(plane)), at / size
    return None


def visited_leaves(query: np.ndarray, forest: list[Tree], sizes: list[np.ndarray], budget: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs in the order of the shared queue until they hold ``budget`` entries."""
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    heapq.heapify(queue)
    found, seen = [], 0
    sides = [tree.planes @ query - tree.offsets if len(tree.planes) else None for tree in forest]
    while queue and seen < budget:
        margin, t, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[t][node]
            near = int(side > 0)
            heapq.heappush(queue, (max(margin, abs(float(side))), t, int(forest[t].children[node, 1 - near])))
            node = int(forest[t].children[node, near])
        found.append((t, -node - 1))
        seen += int(sizes[t][-node - 1])
    return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (``id``, ``v``) whose vector has numbers only, not all zero, and the most common length."""
    v = F.col("v")
    rows = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("v"))
            .where("id is not null and v is not null")
            .where(F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))))
            .where(F.exists(v, lambda x: x != 0)))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0)).dropDuplicates(["id", "v"])


def nearest(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            searched: float = SEARCHED) -> DataFrame:
    """The ``k`` nearest vectors found for each row that satisfies the condition ``queries`` on ``id``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``id`` and its Euclidean distance
    ``score``; ties go to the smaller id, and a row is never its own neighbour.  Null and zero
    vectors, and those with null or non-finite numbers or of an uncommon length, take no part.
    Repeated rows count once.  Equal vectors are indexed as one, with their ``k`` + 1 smallest ids:
    no other of them can be among the ``k`` nearest.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = (rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
              .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"]
    rng = np.random.default_rng(11)
    grown_on = np.unique(matrix(sample), axis=0) if len(sample) else np.zeros((0, 0))
    forest = [grow(grown_on, max(4, len(grown_on) // LEAVES), rng) for _ in range(TREES)]
    sent = spark.sparkContext.broadcast(forest)

    def leaves(batches):
        for b in batches:
            if b.num_rows:
                all_leaves = np.concatenate([t.leaf_of(matrix(b.column(0))) for t in sent.value])
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sent.value)), b.num_rows), pa.int32()),
                                                  pa.array(all_leaves, pa.int32())], names=["tree", "leaf"])

    # One number for each leaf of the forest, whatever the number of vectors.
    sizes = [np.zeros(t.leaves, np.int64) for t in forest]
    for r in points.select("v").mapInArrow(leaves, "tree int, leaf int").groupBy("tree", "leaf").count().collect():
        sizes[r.tree][r.leaf] = r["count"]
    total = int(sizes[0].sum())
    asked = rows.where(queries)
    lanes = -(-asked.count() // CHUNK_ROWS) or 1    # queries are dealt to lanes, and vectors go to each
    budget = max(searched * total, LEAST_SEARCHED)
    chunks = [np.maximum(1, -(-s // CHUNK_ROWS)) for s in sizes]
    kind = rows.schema["v"].dataType.simpleString()

    def index(batches):
        for b in batches:
            if not b.num_rows:
                continue
            x = matrix(b.column(0))
            first = np.array([i[0] for i in b.column(1).to_pylist()])
            for t, tree in enumerate(sent.value):
                leaf = tree.leaf_of(x)
                for lane in range(lanes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), t), pa.int32()), pa.array(leaf, pa.int32()),
                         pa.array(first % chunks[t][leaf], pa.int32()), pa.array(np.full(len(x), lane), pa.int32()),
                         b.column(0), b.column(1)], names=["tree", "leaf", "chunk", "lane", "v", "ids"])

    def search(batches):
        for b in batches:
            if not b.num_rows:
                continue
            places = [(i, t, leaf, c) for i, q in enumerate(matrix(b.column(1)))
                      for t, leaf in visited_leaves(q, sent.value, sizes, budget) for c in range(chunks[t][leaf])]
            i, t, leaf, c = np.array(places).T
            ids = b.column(0).to_numpy()[i]
            for s in range(0, len(i), 20_000):
                part = slice(s, s + 20_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[part], pa.int32()) for x in (t, leaf, c, ids // 7 % lanes)]
                    + [pa.array(ids[part], pa.int64()), b.column(1).take(pa.array(i[part]))],
                    names=["tree", "leaf", "chunk", "lane", "query_id", "v"])

    def rank(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "ids": [], "score": []}
        if held.num_rows and asking.num_rows:
            x, ids = matrix(held["v"]), held["ids"].to_pylist()
            first = np.array([i[0] for i in ids])
            for q, v in zip(asking["query_id"].to_pylist(), matrix(asking["v"])):
                score = np.sqrt(((x - v) ** 2).sum(1))
                best = np.lexsort((first, score))[:k + 1]
                out["query_id"] += [q] * len(best)
                out["ids"] += [ids[j] for j in best]
                out["score"] += score[best].tolist()
        return pa.table([pa.array(out["query_id"], pa.int64()), pa.array(out["ids"], pa.list_(pa.int64())),
                         pa.array(out["score"], pa.float64())], names=list(out))

    place = ["tree", "leaf", "chunk", "lane"]
    where = "tree int, leaf int, chunk int, lane int, "
    held = points.select("v", "ids").mapInArrow(index, where + f"v {kind}, ids array<bigint>")
    asking = asked.select("id", "v").mapInArrow(search, where + f"query_id long, v {kind}")
    found = (held.groupBy(*place).cogroup(asking.groupBy(*place))
             .applyInArrow(rank, "query_id long, ids array<bigint>, score double")
             .withColumn("first", F.col("ids")[0]).dropDuplicates(["query_id", "first"])
             .select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    found = nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 100 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
