"""The corpus pipeline: from raw documents to token ids, one operator after another.

Toxic documents go, one document of each group of near copies stays, benchmark passages and
secrets are cut out of the texts, and what is left is encoded.  Each stage takes the documents that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm import bpe, decontaminate, secrets, simhash, toxicity
from ruleweave.llm.frames import saved
from ruleweave.session import work_path


def apart(docs: DataFrame) -> DataFrame:
    """Texts and ids, with all other columns in ``row``, where no operator's own columns clash with them."""
    others = [f"`{c}`" for c in docs.columns if c.lower() != "text"]
    return docs.select(F.struct(*others).alias("row"), "doc_id", "text")


def like(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``apart`` with the columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c.lower() == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold; the model learns from the ``labels`` table.

    Null and empty texts are scored like others, and rows with equal texts go or stay together.  Labels that
    show only one class stop the pipeline, unless there are no documents.
    """
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model.trees is None and not docs.isEmpty():
        raise ValueError("toxicity can't be learned: outside the held-out quarter, the labels must mark both toxic documents "
                         "and others")
    return like(docs, model.score(apart(docs)).where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id.

    Rows are told apart by themselves, not by their ids, so that repeated and missing ids lose no text.  A row
    without an id stays only if its group has no id; of equal rows one stays.  Null and empty texts are
    copies of each other.
    """
    rows = saved(apart(docs).withColumn("at", F.monotonically_increasing_id()))
    groups = simhash.near_copies(rows, id_col="at").select("at", "component_id")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at"))["at"]
    chosen = rows.select("at", "doc_id").join(groups, "at").groupBy("component_id").agg(best.alias("at"))
    return like(docs, rows.join(chosen.select("at"), "at", "left_semi"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Contaminated documents lose the passages they share with ``benchmark`` items.

    Those that hold little else go; all others stay as they are, null and empty texts too.
    """
    return like(docs, decontaminate.remove_passages(apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; null texts stay null."""
    return like(docs, secrets.redact_secrets(apart(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"))
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scan", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage.

    An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
