"""Many-to-one lookup joins that stay balanced when a few keys hold much of the data.

A lookup side (customer profiles) is unique per key, but the probing side (transactions) can be
dominated by one customer.  A plain shuffle join would send all of that customer's rows to one
task.  ``lookup_join`` therefore

1. broadcasts the lookup side when its row count is known and small;
2. otherwise finds the hot keys from a sample of the probing side and shuffle-joins on the key and a
   salt: a hot key's rows are dealt to ``SALTS`` tasks, and its lookup row is repeated for each of them.

Each probing row has one salt and meets one lookup row, so that none is dropped or duplicated, and the
probing side is read and decoded once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup sides up to this many rows are broadcast whole.  Profiles are broadcast as a key and a
# field map pruned to the fields rules test (about 100 bytes a row, so at most ~20 MB); when the
# whole value text is carried, a tenth of that.
LOOKUP_BROADCAST_ROWS = 200_000
FULL_VALUE_BROADCAST_ROWS = 20_000
# A key is hot when it holds at least this share of the sampled probing rows.
HOT_KEY_SHARE = 0.01
SAMPLE_FRACTION = 0.05
SALTS = 100     # parts of a hot key: even a key that holds all rows has no more in a task than the least hot one


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, so the list collected to the driver is bounded.
    """
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(2, int(total * share))
    return [r[0] for r in counts.filter(F.col("count") >= threshold).select(key).collect()]


def hot_profile_keys(messages: DataFrame, share: float = HOT_KEY_SHARE,
                     fraction: float = SAMPLE_FRACTION, seed: int = 17) -> list:
    """Hot profile keys estimated from a sample of raw payloads.

    Uses the built-in ``get_json_object`` on the sampled messages only, so finding hot keys costs a
    sampled scan rather than a full decoding pass.  The estimate only decides which keys take the
    broadcast path; every record is joined either way.
    """
    text = F.col("value").cast("string")
    user = F.coalesce(F.get_json_object(text, "$.User"), F.get_json_object(text, "$[0].User"))
    keys = messages.sample(fraction=fraction, seed=seed).select(F.concat(F.lit("User"), user).alias("k"))
    return hot_keys(keys, "k", share=share, fraction=1.0, seed=seed)


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                right_rows: int | None = None, broadcast_rows: int = LOOKUP_BROADCAST_ROWS,
                hot: list | None = None) -> DataFrame:
    """Left join of ``left`` to a lookup side that is unique per ``right_key``.

    ``right_rows`` is a known upper bound of the lookup side's rows (for example the row count of
    the raw table it was derived from); it enables the broadcast path.  ``hot`` may pass known hot
    keys; otherwise they are estimated from ``left``.
    """
    cond = F.col(left_key) == F.col(right_key)
    if right_rows is not None and right_rows <= broadcast_rows:
        return left.join(F.broadcast(right), cond, "left")
    # Maps can't be hashed; all other columns tell the rows of a key apart.
    row = F.xxhash64(*[f"`{f.name}`" for f in left.schema if not re.search("map<|variant", f.dataType.simpleString())])
    # Rows without a key match nothing; a made-up key each spreads them over all tasks.
    left = left.withColumn("_key", F.coalesce(left_key, F.concat(F.lit("\0"), row.cast("string"))))
    cond = (F.col("_key") == F.col(right_key)) & F.col(left_key).isNotNull()
    if hot is None:
        # A stream cannot be sampled ahead of time; its joins rely on adaptive skew handling.
        hot = [] if left.isStreaming else hot_keys(left, left_key)
    if not hot:
        return left.join(right, cond, "left").drop("_key")
    none = F.lit(0).cast("long")
    left = left.withColumn("_salt", F.when(F.col("_key").isin(hot), F.pmod(row, F.lit(SALTS))).otherwise(none))
    salts = F.when(F.col(right_key).isin(hot), F.sequence(none, F.lit(SALTS - 1).cast("long"))).otherwise(F.array(none))
    right = right.withColumn("_right_salt", F.explode(salts))
    return left.join(right, cond & (F.col("_salt") == F.col("_right_salt")), "left").drop("_key", "_salt", "_right_salt")
