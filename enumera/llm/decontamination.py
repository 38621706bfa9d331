"""Finds passages of test items in documents, also where they were edited or paraphrased.

Rare word n-grams of the items are the seeds: passages that hold some of an
item's seeds are aligned with it word by word (Smith-Waterman), and the
alignment's score decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enumera.llm.text import mixed, slices, stored, window_hashes, word_hashes
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Words per seed, and the most contexts in which an n-gram counts as rare.
WORDS, RARE = 3, 1000
#: Of every so many consecutive n-grams of an item, a few are seeds even if all are common.
STRETCH, SEEDS = 4, 2
#: Points for a wrong word and for a left-out or added one (a right word has 1), and the least score per item word.
WRONG, GAP, SCORE = -0.5, -0.5, 0.5
#: Words from which an item needs two seeds in a passage; edits can leave a shorter one with a single seed.
LONG_ITEM = 24
#: Bits per n-gram and probes of the Bloom filter that tells whether an n-gram may belong to an item.
#: Whatever the number of items, it lets at most 1 in 200 other n-grams pass.
BITS, PROBES = 16, 3


def _item_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        flat, counts, _ = word_hashes(batch["text"].fillna(""))
        for item, word in zip(batch["item_id"], np.split(flat, np.cumsum(counts)[:-1])):
            grams = window_hashes(word, WORDS).view(np.int64)
            yield pd.DataFrame({"item_id": item, "at": np.arange(len(grams)), "gram": grams})


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        flat, counts, _ = word_hashes(batch["text"].fillna(""))
        yield pd.DataFrame({"item_id": batch["item_id"], "item": np.split(flat.view(np.int64), np.cumsum(counts)[:-1])})


def bloom_filter(grams: np.ndarray) -> np.ndarray:
    """The bits of a filter for these n-grams, in bytes; their number is a power of two."""
    bits = np.zeros(1 << max(10, int(BITS * len(grams)).bit_length()), bool)
    for probe in range(PROBES):
        bits[_places(grams, probe, len(bits))] = True
    return np.packbits(bits)


def _places(grams: np.ndarray, probe: int, size: int) -> np.ndarray:
    return mixed(grams.view(np.uint64) + np.uint64(probe)) & np.uint64(size - 1)


def may_hold(bloom: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The positions of the n-grams that the filter lets pass."""
    at = np.arange(len(grams))
    for probe in range(PROBES):
        place = _places(grams[at], probe, 8 * len(bloom))
        at = at[(bloom[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0]
    return at


def _marked(grams: DataFrame):
    """A broadcast Bloom filter of the n-grams in ``grams``: two to four bytes for each of the items' n-grams."""
    return grams.sparkSession.sparkContext.broadcast(bloom_filter(grams.select("gram").distinct().toPandas()["gram"].to_numpy(np.int64)))


def _hits(part: pd.DataFrame, bloom: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, their n-grams, where marked ones begin, and where each text begins."""
    flat, counts, _ = word_hashes(part["text"])
    grams = window_hashes(flat, WORDS).view(np.int64)
    starts = np.cumsum(counts) - counts
    at = may_hold(bloom, grams)
    row = np.searchsorted(starts, at, "right") - 1
    return flat.view(np.int64), grams, at[at + WORDS <= (starts + counts)[row]], starts


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: ``(score, first word, word after the last)``.

    All pairs advance together along the anti-diagonals of their tables, so
    every cell finds its three neighbours ready.
    """
    n, width, length = len(items), max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((n, width), np.int64), np.zeros((n, length + 2 * width), np.int64)
    real, there = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
    for k, (item, passage) in enumerate(zip(items, passages)):
        a[k, : len(item)], real[k, : len(item)] = item[::-1], True
        b[k, width : width + len(passage)], there[k, width : width + len(passage)] = passage, True
    # Column c stands for item word len - 1 - c, so a diagonal is a plain slice of the passage.
    best, first, last = np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    before, older = np.zeros((n, width + 1)), np.zeros((n, width + 1))
    from_before, from_older = np.zeros((n, width + 1), np.int64), np.zeros((n, width + 1), np.int64)
    for d in range(length + width):
        at = slice(d + 1, d + 1 + width)
        word = np.arange(at.start, at.stop) - width  # the passage word of each column
        valid = real & there[:, at]
        step = np.where(a == b[:, at], 1.0, WRONG)
        cross, skip_item, skip_word = older[:, 1:] + step, before[:, 1:] + GAP, before[:, :-1] + GAP
        now = np.maximum(np.maximum(cross, skip_item), np.maximum(skip_word, 0))
        start = np.where(now == cross, np.where(older[:, 1:] > 0, from_older[:, 1:], word),
                         np.where(now == skip_item, from_before[:, 1:], from_before[:, :-1]))
        now = np.where(valid, now, 0)
        top = now.argmax(axis=1)
        value = now[np.arange(n), top]
        better = value > best
        best = np.where(better, value, best)
        first = np.where(better, start[np.arange(n), top], first)
        last = np.where(better, word[top] + 1, last)
        older, from_older = before, from_before
        before, from_before = np.pad(now, ((0, 0), (0, 1))), np.pad(start, ((0, 0), (0, 1)))
    return best, first, last


def _align_rows(least_score: float):
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(size=batch["words"].map(len)).sort_values("size")
            # Pairs of like length share a table of bounded size.
            for _, part in batch.groupby((batch["size"] + 50).cumsum() // 50_000, sort=False):
                points, first, last = align(part["item"].tolist(), part["words"].tolist())
                part = part.assign(score=points / part["item"].map(len), first_word=part["start"] + first, end_word=part["start"] + last)
                yield part.loc[part["score"] >= least_score, ["doc_id", "item_id", "score", "first_word", "end_word"]]

    return scored


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = SCORE) -> DataFrame:
    """``(doc_id, item_id, score, first_word, end_word)`` of every test item that a document repeats.

    ``score`` is the best alignment's points per item word: 1 for an exact
    copy, about 0.5 for one with a third of its words changed.  The word range
    tells where the document has it; an item that a document repeats in
    several places is reported once, at the best one.

    Seeds are all word n-grams of an item that the documents hold in few
    contexts, so an edited copy is found by whatever the edits left whole.  A
    context is the word before and the word after: copies of a leak share
    theirs, and don't make an item's n-grams common.  Where a stretch of an
    item has too few rare ones, its least common ones are seeds too.
    A passage is aligned with an item if it holds two of its seeds, or one if
    the item has under :data:`LONG_ITEM` words.  Items under three words have no seed and are never
    reported.  Null texts count as empty, repeated rows and items are reported
    once, and an empty table on either side gives no rows.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    tests = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL").dropDuplicates(["item_id"])
    grams = stored(tests.mapInPandas(_item_grams, "item_id long, at int, gram long"), "item-grams")
    known = _marked(grams)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                word, found, at, starts = _hits(part, known.value)
                # A text's first word has 0 before it, and its last one 0 after it.
                around = np.insert(word, np.append(starts, len(word)), 0)
                here = at + np.searchsorted(starts, at, "right")
                context = around[here - 1] * 31 + around[here + WORDS]
                yield pd.DataFrame({"gram": found[at], "context": context}).drop_duplicates()

    # An n-gram that no document holds can't find anything, so it takes no place among the seeds.
    seen = texts.mapInPandas(contexts, "gram long, context long").groupBy("gram").agg(F.approx_count_distinct("context").alias("n"))
    rarest = Window.partitionBy("item_id", F.floor(F.col("at") / STRETCH)).orderBy("n", "at")
    seeds = stored(grams.join(seen, "gram").withColumn("rank", F.row_number().over(rarest))
                   .where((F.col("n") <= RARE) | (F.col("rank") <= SEEDS)).select("item_id", "gram").distinct(), "seeds")
    wanted = _marked(seeds)
    items = stored(tests.mapInPandas(_item_words, "item_id long, item array<long>")
                   .join(seeds.groupBy("item_id").agg(F.count("*").alias("seeds")), "item_id")
                   .select("item_id", "item", F.when(F.size("item") < LONG_ITEM, 1).otherwise(F.least(F.lit(2), F.col("seeds"))).alias("least_seeds")), "items")
    reach = items.agg(F.coalesce(F.max(F.size("item")), F.lit(0))).first()[0]

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                word, found, at, starts = _hits(part, wanted.value)
                ends = np.append(starts[1:], len(word))
                row = np.searchsorted(starts, at, "right") - 1
                # Seeds further apart than the longest item can't belong to one copy of it.
                apart = np.flatnonzero((np.diff(at) > reach) | (np.diff(row) > 0)) + 1
                out = []
                for run in np.split(at, apart) if len(at) else []:
                    k = np.searchsorted(starts, run[0], "right") - 1
                    first, last = max(starts[k], run[0] - reach), min(ends[k], run[-1] + WORDS + reach)
                    out.append((part["doc_id"].iat[k], first - starts[k], word[first:last], np.unique(found[run])))
                yield pd.DataFrame(out, columns=["doc_id", "start", "words", "grams"])

    held = stored(texts.mapInPandas(passages, "doc_id long, start long, words array<long>, grams array<long>"), "passages")
    pairs = (held.select("doc_id", "start", F.explode("grams").alias("gram")).join(seeds, "gram")
             .groupBy("doc_id", "start", "item_id").agg(F.count_distinct("gram").alias("seeds"))
             .join(items, "item_id").where("seeds >= least_seeds"))
    scores = pairs.join(held.select("doc_id", "start", "words"), ["doc_id", "start"]).select("doc_id", "item_id", "start", "item", "words") \
        .mapInPandas(_align_rows(least_score), "doc_id long, item_id long, score double, first_word long, end_word long")
    return scores.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "end_word")).alias("best")) \
        .select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"), "best.end_word")
