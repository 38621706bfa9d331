"""Near-duplicate join on word n-grams: bands of min-hashes find candidates, exact sets decide.

Every text gets one label per tree: a hash of ``d`` min-hashes, which two texts
share with probability ``similarity ** d``.  ``d`` is the same for all texts:
the largest at which texts at the threshold share some label with the target
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.llm.components import connected_components
from enumera.llm.text import slices, stored, window_hashes, word_hashes
from enumera.operators.grouped import split_runs
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Words per n-gram, least Jaccard similarity, trees, longest label, and the part of true links to be found.
WORDS, SIMILARITY, TREES, DEPTH, RECALL = 5, 0.8, 32, 12, 0.995
#: Texts that one task compares with each other at most (twice as many where two blocks meet).
BLOCK = 1_000


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which texts of this similarity share one in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _sets(texts: pd.Series, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes and the set of n-gram hashes of every text; a shorter text is one n-gram."""
    flat, counts, _ = word_hashes(texts)
    for word in np.split(flat, np.cumsum(counts)[:-1]):
        yield word, np.unique(window_hashes(word, min(n, max(1, len(word)))))


def _labels(trees: int, depth: int, n: int):
    random = np.random.default_rng(1)
    times = (random.integers(1 << 31, size=(trees * depth, 1), dtype=np.uint32) << 1) | np.uint32(1)
    plus = random.integers(1 << 32, size=(trees * depth, 1), dtype=np.uint32)
    tree = np.arange(trees, dtype=np.uint64)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                keys, sizes, labels = [], [], []
                for word, grams in _sets(part["text"], n):
                    keys.append(xxhash.xxh3_128_digest(word.tobytes()))
                    sizes.append(len(grams))
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    least = np.full(trees * depth, 0xFFFFFFFF, np.uint32)
                    for at in range(0, len(low), 1024):
                        np.minimum(least, (times * low[at : at + 1024] + plus).min(axis=1), out=least)
                    prefix = tree.copy()
                    for column in least.reshape(trees, depth).T:
                        prefix = _mix(prefix, column)
                    labels.append(prefix.view(np.int64))
                yield pd.DataFrame({"doc": part["doc_id"], "key": keys, "size": sizes, "labels": labels})

    return label


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return a ^ (a >> np.uint64(29))


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity, from the products of their incidence matrix."""
    flat = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    column = np.cumsum(np.concatenate([[0], flat[1:] != flat[:-1]]))
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), np.float32)
        held[row[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    size = np.array([len(s) for s in sets], np.float64)
    return shared >= similarity * (size[:, None] + size - shared) - 1e-6


def _verify(similarity: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in split_runs(batches, ["root", "low", "high"]):
            group = group.drop_duplicates("node")
            block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
            linked = _similar([np.frombuffer(g, np.uint64) for g in group["grams"]], similarity)
            np.fill_diagonal(linked, False)
            if group["low"].iat[0] != group["high"].iat[0]:
                linked &= block[:, None] != block  # pairs within a block are another task's
            node = group["node"].to_numpy()
            least = node.copy()
            while True:
                # The least node that each one reaches inside this group.
                near = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
                if (near == least).all():
                    break
                least = near
            some = linked.any(axis=1)
            yield pd.DataFrame({"node": node, "least": least, "links": linked @ copies})[some]

    return verify


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """The near-duplicate class of every document, and how many others it is linked to.

    Two documents are linked if the sets of their ``words``-word n-grams (white
    space and the case of A-Z ignored) have a Jaccard similarity of at least
    ``similarity``.  A class holds all documents that links connect;
    ``class_id`` is its least ``doc_id``, and ``links`` counts the documents
    linked to this one.

    Copies collapse into one text first, so a text that a third of all rows
    repeat is one node.  Candidates are joined into groups through the least
    text below each trie node, which never lists pairs.  A group is compared
    block by block with the exact sets, so a group of any size fits the tasks.

    Rows with a null text have no links.  Texts without words are copies of
    each other; those shorter than ``words`` words are one n-gram.  Rows that
    repeat a ``doc_id`` are taken to repeat its text and count as copies.  Returns one row per row of ``docs``
    with a ``doc_id``; an empty table gives none.
    """
    depth = prefix_length(similarity, recall)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored(texts.where("text IS NOT NULL").mapInPandas(
        _labels(TREES, depth, words), "doc long, key binary, size int, labels array<long>"), "labels")
    distinct = stored(signed.groupBy("key").agg(F.min("doc").alias("node"), F.count("*").alias("copies"), F.first("labels").alias("labels")), "texts")
    tries = distinct.select("node", F.explode("labels").alias("label"))
    least = tries.groupBy("label").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(tries.join(least, "label").select(F.col("node").alias("a"), F.col("least").alias("b")))
    # A group of n texts falls into blocks; every two blocks meet in one task.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(blocks, "root").join(distinct.select("node", "copies"), "node") \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                yield part.drop(columns="text").assign(grams=[g.tobytes() for _, g in _sets(part["text"], words)])

    sets = texts.join(placed, F.col("doc_id") == F.col("node")) \
        .select("node", "root", "blocks", "block", "copies", "text") \
        .mapInPandas(grams, "node long, root long, blocks long, block int, copies long, grams binary")
    meeting = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))) \
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "grams")
    links = stored(meeting.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
                   .mapInPandas(_verify(similarity), "node long, least long, links long"), "links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    found = distinct.select("key", "node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(classes, "node", "left")
    return texts.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")).unionByName(
        signed.select("doc", "key").join(found, "key").select(
            F.col("doc").alias("doc_id"), F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
