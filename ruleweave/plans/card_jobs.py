"""Jobs over the card transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.columns import parse_amount as amount_value
from ruleweave.functions.columns import readable
from ruleweave.plans.tables import Tables
from ruleweave.session import work_path
from ruleweave.sources.dimension import category_snapshot

CARD_COLUMNS = ["user_id", "card", "year", "month", "day", "time", "amount", "use_chip",
                "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors", "is_fraud"]
# The export's header names, in column order, for the table's columns above.
EXPORT_HEADERS = ["User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
                  "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC", "Errors?",
                  "Is Fraud?"]
# Money remainder after the first character, as read by the rules (DuckDB regular expression).
_AMOUNT_RE = (r"\s*([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
              r"|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?))\s*")

# The amount as the rules read it, over the card export.
PARSE_AMOUNT_SQL = f"""
SELECT amount,
       CASE WHEN regexp_full_match(substr(amount, 2), '{_AMOUNT_RE}')
            THEN TRY_CAST(regexp_replace(regexp_extract(substr(amount, 2), '{_AMOUNT_RE}', 1),
                                         '^[+-]([nN][aA][nN])$', '\\1') AS DOUBLE)
       END AS amount_value
FROM card_transactions
"""

# Card rows whose amount the rules cannot read (null or NaN), all columns, repeats kept.
UNREADABLE_AMOUNTS_SQL = f"""
SELECT c.* FROM card_transactions c
WHERE NOT COALESCE(regexp_full_match(substr(amount, 2), '{_AMOUNT_RE}')
                   AND NOT isnan(TRY_CAST(regexp_replace(regexp_extract(substr(amount, 2), '{_AMOUNT_RE}', 1),
                                                         '^[+-]([nN][aA][nN])$', '\\1') AS DOUBLE)), false)
"""

# Reading the export back from CSV gives the table, with an empty amount read as null.
CARD_TABLE_SQL = """
SELECT user_id, card, year, month, day, time, nullif(amount, '') AS amount, use_chip, merchant_id,
       merchant_city, merchant_state, zip, mcc, errors, is_fraud
FROM card_transactions
"""

CARD_TYPES = {"user_id": "bigint", "card": "int", "year": "int", "month": "int", "day": "int",
              "time": "string", "amount": "string", "use_chip": "string", "merchant_id": "bigint",
              "merchant_city": "string", "merchant_state": "string", "zip": "double", "mcc": "int",
              "errors": "string", "is_fraud": "string"}


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    cards = Tables(spark, folder).card_transactions
    return cards.select("amount", amount_value("amount").alias("amount_value"))


def split_unreadable(cards: DataFrame):
    """``(quarantine, clean)``: rows whose amount the rules cannot read, and the others."""
    ok = F.coalesce(readable(amount_value("amount")), F.lit(False))
    return cards.filter(~ok), cards.filter(ok)


def unreadable_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantined rows apart from the clean ones; returns the quarantine."""
    quarantine, clean = split_unreadable(Tables(spark, folder).card_transactions)
    base = work_path(spark, "amount-quarantine")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine").select(*CARD_COLUMNS)


def amount_quantiles_by_category(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of readable, finite amounts per category (null category included).

    ``percentile_approx`` keeps a mergeable sketch per group, so a category holding most rows is
    combined map-side instead of being gathered into one task.  ``accuracy`` 10,000 bounds the
    rank error to 0.01% of the group size.
    """
    t = Tables(spark, folder)
    snap = F.broadcast(category_snapshot(t.merchant_categories).select("MCC", "Category"))
    v = amount_value("amount")
    rows = (t.card_transactions.select("mcc", v.alias("amount_value"))
            .filter(readable(F.col("amount_value"))
                    & ~F.col("amount_value").isin(float("inf"), float("-inf"))))
    joined = rows.join(snap, rows.mcc == snap.MCC, "left")
    q = F.percentile_approx("amount_value", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("Category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def read_card_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read transaction exports written as CSV with the export's header names.

    Columns come back under the table's names and types; money stays text, empty fields are
    null, and quoted fields may hold commas, accents or line breaks.  Without ``line_breaks`` every
    line is a row, and a large file is read by many tasks instead of one.
    """
    schema = ", ".join(f"`{h}` {CARD_TYPES[c]}" for h, c in zip(EXPORT_HEADERS, CARD_COLUMNS))
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", line_breaks).option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(schema).csv(path))
    return raw.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(EXPORT_HEADERS, CARD_COLUMNS)])


def write_card_csv(cards: DataFrame, path: str) -> None:
    """Write the export as CSV with its header names; nulls become empty fields and empty text
    is quoted, so the two stay apart."""
    (cards.select(*[F.col(c).alias(h) for c, h in zip(CARD_COLUMNS, EXPORT_HEADERS)])
     .write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
