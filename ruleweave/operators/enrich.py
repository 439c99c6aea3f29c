"""Enrichment of records with the customer profile and the merchant-category dimension.

Two modes:

* ``atomic=True`` (default): the profile and the category are attached
  as one unit.  A record without a usable profile passes through unenriched, so its category is
  not attached either, even when the code would match.
* ``atomic=False``: the two lookups are independent.

Rules see one flat record: the record's fields, the profile object's fields (when attached) and
``Category`` / ``Description`` (when attached).  A field name found in more than one of these
sources counts as absent.  The frame therefore keeps the sources apart: ``rec`` (record fields),
``prof`` (profile fields visible to rules) and ``dim_on`` (category fields visible to rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.functions.columns import profile_key
from ruleweave.operators.skew import FULL_VALUE_BROADCAST_ROWS, LOOKUP_BROADCAST_ROWS, lookup_join

CATEGORY_FIELDS = ("Category", "Description")
RECORD_KEY = ["topic", "partition", "offset", "record_idx"]


def with_profile_key(records: DataFrame) -> DataFrame:
    """Adds ``profile_key``: ``'User'`` and the record's ``User`` (integer digits or exact text)."""
    return records.withColumn("profile_key", profile_key(F.col("rec")["User"]))


def lookup_profiles(records: DataFrame, profiles: DataFrame, profile_rows: int | None = None,
                    keep_value: bool = True, hot: list | None = None) -> DataFrame:
    """Left lookup of each record's profile by exact key.

    ``profiles`` is ``profile_objects(...)``: unique keys, JSON-object values only.  Adds
    ``profile_value`` (when kept), ``prof_fields`` and ``found``; a record never fans out.
    """
    right = profiles.select(F.col("key").alias("_pkey"),
                            *( [F.col("value").alias("profile_value")] if keep_value else []),
                            F.col("fields").alias("prof_fields"))
    limit = FULL_VALUE_BROADCAST_ROWS if keep_value else LOOKUP_BROADCAST_ROWS
    joined = lookup_join(records, right, "profile_key", "_pkey", right_rows=profile_rows,
                         broadcast_rows=limit, hot=hot)
    return joined.drop("_pkey").withColumn("found", F.col("prof_fields").isNotNull())


def lookup_categories(records: DataFrame, snapshot: DataFrame, snapshot_rows: int | None = None,
                      broadcast_rows: int = 2_000_000, join_column: str = "MCC") -> DataFrame:
    """Left lookup of the category row by the field ``join_column``.

    The field is the record's own or, where it has none, its profile's.  JSON integers are compared
    with a dimension column of whole numbers, JSON strings with any other, exactly.  ``snapshot``
    has one row per code (``category_snapshot``), so records never multiply.  Adds the join column,
    ``Category``, ``Description`` and ``cat_row_id``.
    """
    field = F.col("rec")[join_column]
    if "prof_fields" in records.columns:
        field = F.coalesce(field, F.col("prof_fields")[join_column])
    code_type = snapshot.schema[join_column].dataType
    code = (F.when(field.kind == "integer", field.txt.try_cast(code_type)) if isinstance(code_type, T.IntegralType)
            else F.when(field.kind == "string", field.txt))
    recs = records.withColumn(join_column, code)
    right = snapshot.select(F.col(join_column).alias("_code"), "Category", "Description",
                            F.col("row_id").alias("cat_row_id"))
    if snapshot_rows is not None and snapshot_rows <= broadcast_rows:
        right = F.broadcast(right)
    return recs.join(right, F.col(join_column) == F.col("_code"), "left").drop("_code")


def enrich(records: DataFrame, profiles: DataFrame, snapshot: DataFrame, atomic: bool = True,
           profile_rows: int | None = None, snapshot_rows: int | None = None,
           keep_value: bool = True, hot: list | None = None, join_column: str = "MCC",
           keep_record: bool = True) -> DataFrame:
    """Records with profile and category attached, and the rule view (``prof``, ``dim_on``).

    The profile lookup comes first, as the join column can also come from it; both are left
    joins, so the row count equals the input's.  Without ``keep_record``, the join column is all that is
    left in ``rec``, so that less is shuffled where profiles are too many to broadcast.
    """
    keyed = with_profile_key(records)
    if not keep_record:
        keyed = keyed.withColumn("rec", F.create_map(F.lit(join_column), F.col("rec")[join_column]))
    with_profiles = lookup_profiles(keyed, profiles, profile_rows, keep_value, hot)
    return attach_categories(with_profiles, snapshot, atomic, snapshot_rows, join_column)


def attach_categories(with_profiles: DataFrame, snapshot: DataFrame, atomic: bool = True,
                      snapshot_rows: int | None = None, join_column: str = "MCC") -> DataFrame:
    """Category lookup and the rule view, given records with ``found`` and ``prof_fields``."""
    e = lookup_categories(with_profiles, snapshot, snapshot_rows, join_column=join_column)
    if atomic:
        enriched = F.col("found")
        e = (e.withColumn("enriched", enriched)
             .withColumn("Category", F.when(enriched, F.col("Category")))
             .withColumn("Description", F.when(enriched, F.col("Description")))
             .withColumn("cat_row_id", F.when(enriched, F.col("cat_row_id")))
             .withColumn("prof", F.when(enriched, F.col("prof_fields")))
             .withColumn("dim_on", enriched))
    else:
        e = (e.withColumn("enriched", F.col("found"))
             .withColumn("prof", F.col("prof_fields"))
             .withColumn("dim_on", F.col("cat_row_id").isNotNull()))
    return e.drop("prof_fields")


ENRICH_COLUMNS = ["topic", "partition", "offset", "record_idx", "enriched", "profile_value",
                  "Category", "Description", "cat_row_id"]
