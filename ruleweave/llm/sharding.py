"""Deals rows to shards by a weighted hash tree of regions, racks and shards.

A row descends the tree.  At each level every child draws a number from the hash of the row's key
and the child's name, scaled by the child's weight, and the highest draw wins.  A child's draw
depends on nothing else, so when weights change, rows move only into or out of subtrees whose
weights changed.  All of it is SQL expressions.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruleweave.llm.frames import saved

Leaf = tuple[int, int, int, float]  # region, rack, shard, weight
NUMBERING_GROUPS = 1_024            # groups of each shard that are numbered on their own

# Two regions of two racks with two shards each, and the same with a ninth shard in a region of its
# own, so that the draws among the first eight stay as they are.
EIGHT_SHARDS: list[Leaf] = [(s // 4, s // 2, s, 1.0) for s in range(8)]
NINE_SHARDS: list[Leaf] = EIGHT_SHARDS + [(2, 4, 8, 1.0)]


def winner(key: Column, level: str, children: Column) -> Column:
    """Name of the child with the highest weighted draw: log of a uniform number over its weight."""
    uniform = lambda name: (F.shiftrightunsigned(F.xxhash64(F.lit(level), name, key), 11) + 0.5) * F.lit(2.0 ** -53)
    return F.array_max(F.transform(children, lambda c: F.struct(
        (F.log(uniform(c["name"])) / c["weight"]).alias("draw"), c["name"].alias("name"))))["name"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of a key as a struct of ``region``, ``rack`` and ``shard``."""
    below: dict[tuple, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for region, rack, shard, weight in tree:
        if weight > 0:
            below["region", None][region] += weight
            below["rack", region][rack] += weight
            below["shard", rack][shard] += weight
    listed = lambda children: F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight"))
                                        for n, w in sorted(children.items())])
    table = lambda level: F.create_map(*[x for (k, parent), c in below.items() if k == level
                                         for x in (F.lit(parent), listed(c))])
    region = winner(key, "region", listed(below["region", None]))
    rack = lambda r: winner(key, "rack", F.element_at(table("rack"), r))
    # Each level's result is bound once by a one-element array.
    return F.transform(F.array(region), lambda r: F.transform(
        F.array(rack(r)), lambda k: F.struct(
            r.alias("region"), k.alias("rack"),
            winner(key, "shard", F.element_at(table("shard"), k)).alias("shard")))[0])[0]


def number_rows(rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each value of ``by``.

    Each value's rows fall into hashed groups; groups are numbered on their own and start where the
    groups before them end, so that no task numbers all rows of a shard.
    """
    rows = saved(rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_GROUPS)).cast("int")))
    before = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(by, "part").count().select(
        by, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(by, "part").orderBy(*order))
    # One row for each group of each shard: small, whatever the number of rows.
    return (rows.withColumn("nth", within).join(F.broadcast(starts), [by, "part"])
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("long")).drop("part", "nth", "start"))


def assign_shards(docs: DataFrame, tree: list[Leaf], grown: list[Leaf] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, ``size``, ``text_crc32``, ``region``, ``rack``, ``shard``,
    ``slot`` and ``grown_shard``, the row's shard in the ``grown`` tree (null without one).

    ``size`` is the text's UTF-8 bytes plus 1.  Null texts count as empty.  Rows with equal ids go
    to one shard, rows without an id likewise.  Repeated rows stay, each with a slot of its own.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.col("id")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    to = rows.select("*", shard_of(key, tree).alias("place"),
                     (shard_of(key, grown)["shard"] if grown else F.lit(None).cast("int")).alias("grown_shard"))
    flat = to.select("id", "size", "text_crc32", "place.region", "place.rack", "place.shard", "grown_shard")
    return number_rows(flat, "shard", ["id", "text_crc32", "size"]).withColumnRenamed("id", id_col)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document on one of eight shards, and show where it goes with a ninth."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), EIGHT_SHARDS, NINE_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
                         "region", "rack")
