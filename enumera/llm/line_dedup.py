"""Removes passages of lines that an earlier document already holds.

From every line, and back from every line, the shortest run of lines with
enough words is a chunk.  So its boundaries depend on its content alone: lines
inserted before a passage shift its chunks but don't change them.  Rolling
hashes over the hashes of the lines find the chunks that occur earlier in the
corpus, and a comparison of their bytes confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from enumera.llm.text import hashes, mixed, stored, utf8
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Words that a chunk needs at least.
LEAST_WORDS = 50
#: The base of the rolling hash, an odd number, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

CUT = StructType([StructField("text", StringType()), StructField("removed_lines", IntegerType())])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def chunks(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of the shortest chunks that begin or end at each line.

    Any run of lines with ``least_words`` words is covered by the chunks inside it.
    """
    lines = [utf8(x) for x in text.split("\n")]
    words = np.cumsum([0, *(len(x.split()) for x in lines)])
    if words[-1] < least_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    end = np.searchsorted(words, words[:-1] + least_words)
    start = np.searchsorted(words, words[1:] - least_words, side="right") - 1
    forward, back = np.flatnonzero(end <= len(lines)), np.flatnonzero(start >= 0)
    bounds = np.unique(np.concatenate([np.stack([forward, end[forward]], 1), np.stack([start[back], back + 1], 1)]), axis=0)
    start, end = bounds.T
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes(lines) * _powers(BASE, len(lines) - 1))])
    rolling = (total[end] - total[start]) * _powers(INVERSE, len(lines))[start]
    return start, end - start, mixed(rolling + (end - start).astype(np.uint64)).view(np.int64)


def dedup_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove the passages of ``text`` that the corpus already holds; their first occurrence stays.

    A line goes if it lies in a run of lines with at least ``least_words``
    words that occurs as a whole, byte for byte, in one document with a lower
    ``doc_id`` or further up in the same one.  The first occurrence of a line
    always stays, so no line vanishes from the corpus.

    The columns of ``docs`` stay as they are, and ``removed_lines`` is added.
    Null texts and rows with a null ``doc_id`` stay untouched.  Different texts
    under one ``doc_id`` are documents of their own, in a fixed order; rows
    that repeat both the id and the text are one document and get the same
    result.  A text of any length is compared whole.  An empty table gives no rows.

    Leave out columns before the call rather than after it: a result that
    drops some of them shuffles the texts twice.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chunks(text, least_words) for text in batch["text"]]
            count = [len(f[0]) for f in found]
            line, lines, hash_ = (np.concatenate(part) for part in zip(*found)) if found else [np.empty(0, np.int64)] * 3
            yield pd.DataFrame({"doc": np.repeat(batch["doc_id"].to_numpy(), count), "version": np.repeat(batch["version"].to_numpy(), count),
                                "line": line, "lines": lines, "hash": hash_})

    version = F.xxhash64("text")
    has_lines = F.expr("doc_id IS NOT NULL AND text IS NOT NULL AND text <> ''")
    docs = docs.drop("removed_lines")
    texts = docs.where(has_lines).select("doc_id", version.alias("version"), "text")
    shown = texts.mapInPandas(find, "doc long, version long, line int, lines int, hash long")
    place = F.struct("doc", "version", "line")
    firsts = shown.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    repeated = shown.join(firsts, "hash").where(place != F.col("first"))
    # Chunks overlap; a few of each document cover the same lines, and only their bytes are compared.
    covering = stored(repeated.groupBy("doc", "version").agg(F.collect_list(F.struct("line", "lines", "hash", "first")).alias("all"))
                      .select("doc", "version", F.explode(F.transform(_cover("all.line", "all.lines"), lambda k: F.get("all", k))).alias("c"))
                      .select("doc", "version", "c.*"), "repeated-chunks")
    sources = covering.groupBy("hash", "lines").agg(F.min("first").alias("first")).select("first.*", "lines", "hash")
    places = covering.drop("first").unionByName(sources).groupBy(F.col("doc").alias("of_doc"), F.col("version").alias("of_version")) \
        .agg(F.collect_list(F.struct("line", "lines", "hash")).alias("at"))
    # The comparison and the cut both need the texts beside their chunks.  They read the same rows in the same order, all
    # columns included, so Spark shuffles the texts once for both.
    dealt = docs.where(has_lines).withColumn("_version", version).repartition("doc_id", "_version")
    compared = dealt.join(places, F.expr("doc_id = of_doc AND _version = of_version")).mapInArrow(_chunk_bytes, "hash long, bytes binary")
    unequal = compared.groupBy("hash").agg(F.min("bytes").alias("a"), F.max("bytes").alias("b")).where("a <> b").select("hash")
    spans = covering.join(unequal, "hash", "left_anti").groupBy(F.col("doc").alias("_of_doc"), F.col("version").alias("_of_version")) \
        .agg(F.collect_list("line").alias("_line"), F.collect_list("lines").alias("_lines"))
    marked = dealt.join(spans, F.expr("doc_id = _of_doc AND _version = _of_version"), "left")
    cut = F.when(F.col("_of_doc").isNotNull(), _without("text", "_line", "_lines"))
    return (marked.withColumn("_cut", cut).withColumn("text", F.coalesce("_cut.text", "text"))
            .withColumn("removed_lines", F.coalesce("_cut.removed_lines", F.lit(0)))
            .drop("_version", "_of_doc", "_of_version", "_line", "_lines", "_cut")
            .unionByName(docs.where(~has_lines).withColumn("removed_lines", F.lit(0))))


@F.pandas_udf(ArrayType(IntegerType()))
def _cover(line: pd.Series, lines: pd.Series) -> pd.Series:
    """Positions of the fewest of a document's chunks that cover the same lines as all of them."""
    out = []
    for starts, counts in zip(line, lines):
        ends = starts + counts
        chosen, covered, best = [], 0, None
        for k in np.argsort(starts, kind="stable").tolist():
            if starts[k] > covered:
                if best is not None:
                    chosen.append(best)
                    covered, best = ends[best], None
                covered = max(covered, starts[k])
            if ends[k] > (covered if best is None else ends[best]):
                best = k
        out.append(chosen if best is None else [*chosen, best])
    return pd.Series(out)


def _chunk_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and the bytes of every chunk that ``at`` lists for a text."""
    for batch in batches:
        keys, found = [], []
        for text, at in zip(batch["text"], batch["at"]):
            parts = text.as_py().split("\n")
            for chunk in at.as_py():
                keys.append(chunk["hash"])
                found.append(utf8("\n".join(parts[chunk["line"] : chunk["line"] + chunk["lines"]])))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.binary())], ["hash", "bytes"])


@F.pandas_udf(CUT)
def _without(text: pd.Series, line: pd.Series, lines: pd.Series) -> pd.DataFrame:
    out = []
    for t, starts, counts in zip(text, line, lines):
        if starts is None:
            out.append((t, 0))
            continue
        parts = t.split("\n")
        gone = {k for s, n in zip(starts, counts) for k in range(s, s + n)}
        out.append(("\n".join(x for k, x in enumerate(parts) if k not in gone), len(gone)))
    return pd.DataFrame(out, columns=["text", "removed_lines"])
