"""Skew-tolerant "previous row" within a key.

``lag(x) over (partition by key order by t, id)`` sends every row of a key
to one task.  A single pincode may carry a third of all rows, so here the
keys with many rows are cut into chunks of consecutive rows: one chunk per
(key, t, id bucket).  All other keys, which are most, stay whole.  The lag
runs inside chunks, which spread over all tasks.  The first row of a chunk
takes the last value of the key's previous chunk.  That one is found the same
way, in a summary with one row per chunk, which is cut by (key, t) in turn.
So what one task orders for a key is at most ``WHOLE_KEY_ROWS`` rows, the rows
of one bucket, the buckets of one ``t``, or one row per ``t``.  The rows are
shuffled once; the summary covers only the keys that are cut, and the join
back reuses the rows' partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULLS_LAST_DAY = 2 ** 31  # sorts after every real day number

# Rows are counted per hash slot of the key, so the broadcast list of busy
# slots has at most KEY_SLOTS entries, however many keys there are.
KEY_SLOTS = 1 << 16
# A window keeps this many rows of a group in a plain array by default; for
# larger groups it allocates pages of memory, which may spill.
WHOLE_KEY_ROWS = 4096


def day_number_nulls_last(c) -> Column:
    """Days since 1970-01-01 as a long, with null dates after all others."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.unix_date(col).cast("long"), F.lit(NULLS_LAST_DAY).cast("long"))


def day_of_number(c: str) -> Column:
    """The date that :func:`day_number_nulls_last` numbered."""
    return F.date_from_unix_date(F.nullif(F.col(c), F.lit(NULLS_LAST_DAY)).cast("int"))


def ordered_lag(df: DataFrame, key: str, order_col: str, tiebreak: str, value: str,
                out: str, bucket_width: int = 1 << 20, whole_key_rows: int = WHOLE_KEY_ROWS) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key``.

    Rows are ordered by ``order_col`` (a long without nulls) then by
    ``tiebreak`` (a unique long).  The first row of a key gets null.
    ``bucket_width`` bounds how many consecutive ``tiebreak`` values of one
    (key, order) pair share a chunk.  A key is cut into chunks if its hash
    slot holds more than ``whole_key_rows`` rows.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS))
    bucket = F.floor(F.col(tiebreak) / F.lit(bucket_width))
    busy = F.broadcast(df.groupBy(slot.alias("_busy")).agg(F.count(F.lit(1)).alias("_rows"))
                       .filter(F.col("_rows") > whole_key_rows).select("_busy"))
    in_busy_slot = slot == F.col("_busy")

    cut_rows = df.join(busy, in_busy_slot, "left_semi").withColumns({"_chunk": F.col(order_col), "_bucket": bucket})
    summary = _previous_chunks(cut_rows, [key, "_chunk", "_bucket"], tiebreak, value)

    cut = F.col("_busy").isNotNull() | F.col(key).isNull()
    rows = df.join(busy, in_busy_slot, "left").withColumns({
        "_chunk": F.when(cut, F.col(order_col)), "_bucket": F.when(cut, bucket)})
    lagged = _lag_in_chunks(rows, [key, "_chunk", "_bucket"], [order_col, tiebreak], summary, value, out)
    return lagged.select(*[c for c in df.columns if c != out], out)


def _previous_chunks(rows: DataFrame, chunk: list[str], last: str, value: str) -> DataFrame:
    """One row per chunk: the last ``value`` of the key's previous chunk as ``_prev_chunk_last``.

    ``chunk`` is the key and the columns that order its chunks; ``last`` orders the rows in a chunk.
    """
    # The summary needs none of the window's columns, so Catalyst plans it
    # as a narrow scan with a map-side partial aggregate: only one row per
    # chunk and task is shuffled, never the rows themselves.
    ends = rows.groupBy(*chunk).agg(F.max_by(value, last).alias("_chunk_last"))
    *outer, inner = chunk
    if len(outer) == 1:
        in_key = Window.partitionBy(*outer).orderBy(inner)
        found = ends.withColumn("_prev_chunk_last", F.lag("_chunk_last").over(in_key))
    else:
        found = _lag_in_chunks(ends, outer, [inner], _previous_chunks(ends, outer, inner, "_chunk_last"),
                               "_chunk_last", "_prev_chunk_last")
    return found.select(*chunk, "_prev_chunk_last")


def _lag_in_chunks(rows: DataFrame, chunk: list[str], order: list[str], summary: DataFrame,
                   value: str, out: str) -> DataFrame:
    """Add the previous row's ``value``; a chunk's first row takes it from the ``summary`` of previous chunks."""
    in_chunk = Window.partitionBy(*chunk).orderBy(*order)
    kept = [c for c in rows.columns if c != out]
    rows = rows.withColumns({"_local_prev": F.lag(value).over(in_chunk), "_chunk_first": F.row_number().over(in_chunk) == 1})
    found = F.when(F.col("_chunk_first"), F.col("_prev_chunk_last")).otherwise(F.col("_local_prev"))
    return rows.join(summary, chunk, "left").select(*kept, found.alias(out))
