"""Helpers shared by the text operators: bounded slices of a batch, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enumera.session import fresh_dir, ship_by_value

ship_by_value(__name__)

#: Characters handled at once inside a task.  Its word and character arrays take up to about 40 bytes for each.
SLICE_CHARS = 1_000_000


def remainder(doc_id: Column, divisor: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``divisor``: a stable split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts the lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str | StructType) -> DataFrame:
    """``mapInPandas`` that keeps whole numbers exact beside nulls, which otherwise turn them into floating point."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wanted = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in function(batch.to_pandas(integer_object_nulls=True) for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, wanted, preserve_index=False)

    return df.mapInArrow(run, schema)


def slices(frame: pd.DataFrame, column: str = "text") -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows of about :data:`SLICE_CHARS` characters; null texts become empty."""
    if frame.empty:
        return
    frame = frame.assign(**{column: frame[column].fillna("")})
    run = frame[column].str.len().cumsum() // SLICE_CHARS
    for _, part in frame.groupby(run.to_numpy(), sort=False):
        yield part.reset_index(drop=True)


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def hashes(values) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly; distinct ones stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pd.Series, ending: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """``(hash of every word in order, number of words of each text, hash of each word's last bytes)``.

    Words lie between ASCII white space, and A-Z count as lower case.  A hash is
    the sum of a word's bytes, each times a number that belongs to its place.
    The last part is ``None`` unless ``ending`` gives a number of bytes.
    """
    raw = [utf8(t) for t in texts]
    chars = np.frombuffer(b"\n".join([*raw, b""]).lower(), np.uint8)
    inside = (chars != 32) & ((chars < 9) | (chars > 13))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    factors = mixed(np.arange(1, int(lengths.max(initial=0)) + 1, dtype=np.uint64))
    hashed = mixed(np.add.reduceat((chars[inside] + np.uint64(1)) * factors[place], firsts)) if len(firsts) else np.empty(0, np.uint64)
    texts_at = np.cumsum([0, *(len(r) + 1 for r in raw)])
    last = None
    if ending:
        last = np.zeros(len(ends), np.uint64)
        for k in range(1, ending + 1):
            last = last * np.uint64(257) + np.where(k <= lengths, chars[ends - k] + np.uint64(1), np.uint64(0))
    return hashed, np.diff(np.searchsorted(starts, texts_at)), last


def window_hashes(word: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive word hashes (``len(word) - n + 1`` of them)."""
    size = len(word) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = (out ^ word[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
