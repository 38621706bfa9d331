"""Draws the documents that look most like a target collection, by importance weights of hashed word n-grams.

A document's weight is the mean gain of its words and word pairs: how much more
often the target holds them than the corpus does.  Random noise on top makes
the ranking a weighted draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import SLICE_CHARS, stored
from enumera.session import ship_by_value

ship_by_value(__name__)

#: What separates words: ASCII characters other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Hash buckets of the features; percent of the documents to draw, the words that these need, and the draw's seed.
BUCKETS, PERCENT, LEAST_WORDS, SEED = 10_000, 25, 20, 7


def _text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows of about :data:`SLICE_CHARS` bytes of ``text``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // SLICE_CHARS)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)]):
        if last > first:
            yield batch.slice(first, last - first)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bucket of every feature, its text, words of each text)``: all single words, then all pairs of neighbours."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAP)
    row = pc.list_parent_indices(parts).to_numpy()
    flat = pc.list_flatten(parts)
    # A text that begins or ends with a gap has an empty part there.
    real = pc.not_equal(flat, "")
    coded, row = flat.filter(real).dictionary_encode(), row[real.to_numpy(zero_copy_only=False)]
    code = coded.indices.to_numpy().astype(np.int64)
    words = [w.encode() for w in coded.dictionary.to_pylist()]
    crc = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    # Shifted by one place, the codes give every word's next one.
    pair = np.flatnonzero(row[1:] == row[:-1])
    distinct, at = np.unique(code[pair] * len(words) + code[pair + 1], return_inverse=True)
    spaced, start = [b" " + w for w in words], crc.tolist()
    pair_crc = np.fromiter((zlib.crc32(spaced[k % len(words)], start[k // len(words)]) for k in distinct.tolist()), np.int64, len(distinct))
    buckets = np.concatenate([pa.array(crc % BUCKETS).take(coded.indices).to_numpy(), (pair_crc % BUCKETS)[at]])
    return buckets, np.concatenate([row, row[pair]]), np.bincount(row, minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in _text_slices(batch):
            counts += np.bincount(features(part["text"])[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": counts})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select("text").mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"]] = counted["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    s, t, width = corpus.sum(), target.sum(), float(len(corpus))
    ratios = (target + 1.0) * (s + width) / ((corpus + 1.0) * (t + width))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document.

    ``weight`` is the mean gain of the features, rounded down (0 without any).
    ``score`` adds Gumbel noise from a hash of the seed and ``doc_id``.
    """
    def noise(doc_id: int | None) -> int:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_slices(batch):
                bucket, row, words = features(part["text"])
                n = np.bincount(row, minlength=len(part))
                # Sums of integers below 2**53 are exact in doubles.
                total = np.bincount(row, gains[bucket], len(part)).astype(np.int64)
                weight = np.where(n > 0, total // np.maximum(n, 1), 0)
                score = weight + np.array([noise(k) for k in part["doc_id"].to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (words, n, weight, score))],
                                                 ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def draw(weights: DataFrame, percent: float = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...) to the ``percent`` highest scores among documents of at least ``least_words`` words.

    The others have none.  Equal scores go by ``doc_id``.  The rows are sorted over range partitions, and each
    partition's rows are numbered from the number of rows in those before it.
    """
    order = [F.col("fits").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    row = F.monotonically_increasing_id()
    ranked = stored(weights.withColumn("fits", F.col("n_words") >= least_words).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.shiftright(row, 33)).withColumn("at", row.bitwiseAND((1 << 33) - 1)), "ranked")
    # One row per partition.
    sizes = ranked.groupBy("part").agg(F.count("*").alias("n"), F.count_if("fits").alias("fitting")).toPandas().sort_values("part")
    last = math.floor(percent * int(sizes["fitting"].sum()) / 100)
    starts = weights.sparkSession.createDataFrame(
        list(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist())), "part long, before long")
    rank = F.col("before") + F.col("at") + 1
    return ranked.join(F.broadcast(starts), "part").withColumn("rank", F.when(rank <= last, rank)).drop("part", "at", "before", "fits")


def weigh_and_draw(docs: DataFrame, target: DataFrame, percent: float = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document; ``rank`` is null for those not drawn.

    Only A-Z change to lower case.  Words are runs of digits, letters a-z and
    characters beyond ASCII; features are all words and all pairs of
    neighbouring words, repeats included, hashed into :data:`BUCKETS` buckets.
    ``target`` is any table with ``text``.

    Null texts count as empty and texts may have any length.  Repeated rows are
    weighed and ranked each, a null ``doc_id`` ranks before others of its score, other columns are left out,
    and an empty ``docs`` gives no rows.  With an empty ``target`` rare words weigh most.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    # Written first, as the range partitioning reads its input twice.
    return draw(stored(importance_weights(docs, gains, seed), "weights"), percent, least_words)


def resample(docs: DataFrame, target: DataFrame, percent: float = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`weigh_and_draw` draws, unchanged; rows without ``doc_id`` are left out."""
    drawn = weigh_and_draw(docs, target, percent, least_words, seed).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
