"""Access to the workload's input tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("card_transactions", "topic_messages", "decision_log", "profile_store", "profile_updates",
          "transaction_files", "merchant_categories", "rule_sets")


class Tables:
    """Lazily read input tables of one folder; each job takes the folder as an argument."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
