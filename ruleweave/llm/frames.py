"""Shared plumbing: adding columns computed in Python to a frame, one bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.session import ensure_checkpoint_dir

# Text held as Python objects at any time by one task.
SLICE_BYTES = 4_000_000
# Rows of a few short columns that are broadcast at most.
BROADCAST_ROWS = 100_000


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes (one row at least)."""
    values = batch.column(batch.schema.get_field_index(column))
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(values).to_pylist()):
        if held and held + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += (n or 0) + 16
    if start < batch.num_rows:
        yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, with an empty one for null."""
    return [x or "" for x in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The frame's columns except those that ``names`` will replace (names compare without case)."""
    taken = {x.lower() for x in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, added: str, prepare: Callable[[], Callable[[list[str]], list[pa.Array]]],
                text_col: str = "text") -> DataFrame:
    """Append columns computed from each row's text; columns of the same names are replaced.

    ``added`` is a DDL list of the new columns.  ``prepare`` runs once in each task and returns the
    function that maps a list of texts to one Arrow array for each new column.
    """
    new = T.StructType.fromDDL(added)
    kept = without(df, new.names)
    schema = T.StructType([df.schema[c] for c in kept] + list(new))

    def run(batches):
        pa.default_memory_pool().release_unused()  # workers are reused and would keep what earlier tasks needed
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text_col):
                yield pa.RecordBatch.from_arrays(part.columns + compute(texts_of(part, text_col)),
                                                 names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """Compute the frame once into the shared checkpoint folder, so that later reads and lost
    executors never repeat its work."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The frame, marked for broadcasting if it has at most so many rows, which are counted first."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
