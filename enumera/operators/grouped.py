"""Many small groups through one pandas pass per partition.

``groupBy(...).applyInPandas`` pays a fixed Arrow round trip for every group,
which dominates when there are thousands of groups of a few dozen rows each
(one daily series per pincode, one sample per tree).  Here Spark still does
the distribution: rows are hash-partitioned by the keys and sorted by keys
(and an optional order) inside each partition, so every group arrives as
one contiguous run.  ``mapInPandas`` then streams the partition's Arrow
batches and calls ``fn`` once per complete group, holding at most one group
plus one batch in memory.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame

from enumera.session import ship_by_value

ship_by_value(__name__)

OUTPUT_ROWS = 10_000  # rows per output batch of the grouped pass


def _continues(piece: pd.DataFrame, run: pd.DataFrame, keys: list[str]) -> bool:
    """Whether ``run`` starts with the key that ``piece`` ends with (nulls equal)."""
    for k in keys:
        a, b = piece[k].iloc[-1], run[k].iloc[0]
        if pd.isna(a) and pd.isna(b):
            continue
        if pd.isna(a) or pd.isna(b) or a != b:
            return False
    return True


def _joined(pieces: list[pd.DataFrame]) -> pd.DataFrame:
    return pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)


def split_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield each run of equal ``keys`` (nulls equal) from key-sorted batches.

    A run may straddle batches: its pieces are kept until a different key
    shows it is complete, then joined once, so a long run costs one copy.
    """
    open_run: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        runs = [g for _, g in batch.groupby(keys, sort=False, dropna=False)]
        if open_run and not _continues(open_run[-1], runs[0], keys):
            yield _joined(open_run)
            open_run = []
        open_run.append(runs[0])
        if len(runs) > 1:
            yield _joined(open_run)
            yield from runs[1:-1]
            open_run = [runs[-1]]
    if open_run:
        yield _joined(open_run)


def map_sorted_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                      schema: str, partitions: int, order: list[str | Column] | None = None) -> DataFrame:
    """Apply ``fn`` to every ``keys`` group of ``df`` and union the results.

    ``fn`` gets one group's rows (sorted by ``order`` when given) and returns
    a pandas frame matching ``schema``.  A group is handled whole by one task,
    so callers first reduce the data to groups bounded by something other
    than the data volume (one point per calendar day, a fixed-size sample).  ``partitions`` sets the fixed number
    of tasks: the groups are usually tiny next to the work done on them, so
    adaptive coalescing would otherwise pack them into a single task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Small outputs are gathered into batches of about OUTPUT_ROWS rows,
        # so thousands of groups do not each become an Arrow batch.
        done, rows = [], 0
        for group in split_runs(batches, keys):
            out = fn(group.reset_index(drop=True))
            if out is not None and len(out):
                done.append(out)
                rows += len(out)
                if rows >= OUTPUT_ROWS:
                    yield _joined(done)
                    done, rows = [], 0
        if done:
            yield _joined(done)

    spread = df.repartition(partitions, *keys).sortWithinPartitions(*keys, *(order or []))
    return spread.mapInPandas(run, schema)
