"""Groups the spelling variants of a corpus's words through a permuterm index.

A word with a terminator behind it is turned round at every letter.  Among the
sorted rotations, words that differ in one letter lie in one range: they share
the whole rotation but for its last letter, and a word that lacks this letter
is the beginning of the range itself.  One scan of the ranges finds every
word's neighbours, and no other words are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import stored, utf8
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Letters and occurrences that a word needs, and how much more frequent its form must be.
LETTERS, OCCURRENCES, RATIO = 6, 5, 5
#: A run of letters in UTF-8: a-z, and U+00C0 to U+00FF behind their lead byte.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters of a text that are counted at once, distinct words that a task holds before it hands them on, and rotations of a batch.
PIECE, HELD_WORDS, ROTATIONS = 1_000_000, 1_000_000, 500_000

#: A word begins a range, belongs to it by one more letter, or by one that only doubles the letter before it.
WHOLE, LONGER, DOUBLED = 0, 1, 2


def pieces(text: str) -> Iterator[str]:
    """A text of any length, cut between words into pieces of about :data:`PIECE` characters."""
    at = 0
    while at < len(text):
        cut = NO_LETTER.search(text, at + PIECE)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def frame() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"].dropna():
            for piece in pieces(text):
                counts.update(RUN.findall(utf8(piece).lower()))
        if len(counts) > HELD_WORDS:
            yield frame()
            counts.clear()
    if counts:
        yield frame()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: every run of Latin letters in ``text`` with its occurrences; A-Z count as lower case."""
    return docs.select("text").mapInPandas(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["range", "id", "less", "role"])

    for batch in batches:
        for number, word, n in zip(batch["id"], batch["word"], batch["n"]):
            # Four bytes a letter and a terminator in the middle, so every rotation is a slice.
            size, turned = 4 * len(word), (word + "\0" + word).encode("utf-32-le")
            for at in range(0, size + 4, 4):
                rows.append((xxhash.xxh3_128_digest(turned[at : at + size + 4]), number, -n, WHOLE))
                if at < size:
                    role = DOUBLED if at and turned[at - 4 : at] == turned[at : at + 4] else LONGER
                    rows.append((xxhash.xxh3_128_digest(turned[at + 4 : at + 4 + size]), number, -n, role))
            if len(rows) >= ROTATIONS:
                yield frame()
                rows.clear()
    if rows:
        yield frame()


def _neighbours(members: Column) -> Column:
    """Each word of a range with the number of others near it, and the most frequent of these."""
    def has(role: int) -> Column:
        return F.exists(members, lambda m: m["role"] == role).cast("int")

    def scan(m: Column) -> Column:
        # Either of two equal letters can be left out to the same effect; the pair counts where the first one is.
        again = F.when(m["role"] == WHOLE, has(DOUBLED)).when(m["role"] == DOUBLED, has(WHOLE)).otherwise(0)
        best = F.when(members[0]["id"] == m["id"], members[1]).otherwise(members[0])
        return F.struct(m["id"].alias("id"), (F.size(members) - 1 - again).alias("near"), best["less"].alias("less"), best["id"].alias("best"))

    return F.transform(members, scan)


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best, best_n)`` of every word that has near ones.

    ``words`` has ``id``, ``word`` and ``n``.  Near words differ in exactly one
    letter that is replaced, left out or added.  ``best`` is the most frequent
    of them, the one with the least id among equals.  A range holds at most one
    word for every letter of the alphabet, so no group grows with the corpus.
    """
    ranges = (words.select("id", "word", "n").mapInPandas(_rotate, "range binary, id long, less long, role int")
              .groupBy("range").agg(F.array_sort(F.collect_list(F.struct("less", "id", "role"))).alias("members")).where("size(members) > 1"))
    return (ranges.select(F.explode(_neighbours(F.col("members"))).alias("m")).select("m.*")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "best")).alias("first"))
            .select("id", "n_near", "first.best", (-F.col("first.less")).alias("best_n")))


def spelling_variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: float = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: the words of ``text``, and which of them are variants of others.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case, that have at least ``letters`` letters and ``occurrences``
    occurrences (``n``).  A word's ``form`` is its most frequent near word, the
    first in order among equals, if that is at least ``ratio`` times (over 1)
    as frequent; otherwise it is null.  ``root`` is where following the forms
    ends, so all words with one root are a group; a word without a form is its
    own root.  ``n_near`` counts the words that differ in one letter.

    Only ``text`` is read.  Null and empty texts have no words, repeated rows
    count each time, texts may have any length, and an empty table gives no
    rows.
    """
    counted = word_counts(docs).where((F.char_length("word") >= letters) & (F.col("n") >= occurrences))
    # Numbered in order, so that the least number is the first word among equals.
    words = stored(counted.repartitionByRange("word").sortWithinPartitions("word")
                   .select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    close = F.col("best_n") >= F.col("n") * ratio
    known = stored(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(close, F.col("best")).alias("form"), F.when(close, F.col("best_n")).alias("form_n")), "near-words")
    roots = known.where("form IS NOT NULL").select("id", F.col("form").alias("root"))
    # Every step multiplies the frequency, which bounds the steps; each round doubles those taken.
    steps = math.log(max(1, (known.agg(F.max("n")).first()[0] or 1) / occurrences), ratio)
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    named = (known.select("id", "form").join(roots, "id")
             .join(words.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form")
             .join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "form_word", "root_word"))
    return known.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
