"""Quality rules whose thresholds follow the data: quantile sketches per language and source.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import stored

WORD = r"([^\x20\x09-\x0D]+)"
#: Shares of a text that junk has too much of, and the least spread of each: a single repeated line or phrase
#: or a few symbols in the shortest text that passes the base rules are no junk.
SHARES = {"symbols": 0.02, "dup_lines": 0.06, "repeats": 0.06, "odd_length": 0.02}
#: How many times the spread a share may lie above the median, and the most that the outer quantile adds to the spread.
REACH, OUTER_SPREAD = 4.0, 0.1
#: Documents that a source needs for thresholds of its own; the sketches of smaller ones only feed their language's.
OWN_SKETCH = 200


def _repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows whose hash occurs twice or more.

    Sorting (hash, position) brings equal windows together; the positions that
    have an equal neighbour, in order, give the words that they cover.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds the sorted pairs to a name, so that they are sorted once.
    repeated = F.transform(F.array(pairs), lambda p: F.filter(
        p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))[0]
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole ``text``; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(1)))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    shifted = [F.slice("_words", k, F.greatest(F.size("_words") - 2, F.lit(0))) for k in (1, 2, 3)]
    hashed = split.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w)).alias("_windows"),
    )
    twice = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return hashed.withColumn("n_repeat_words", F.when(twice, _repeated_words(F.col("_windows"))).otherwise(F.lit(0).cast("long"))) \
        .drop("_words", "_windows")


def adaptive_quality(docs: DataFrame) -> DataFrame:
    """Keep or reject each document by thresholds learnt from its own language and source.

    A first pass counts words, symbols and repetitions.  Quantile sketches of
    the derived shares are built per language and source and merged per
    language; their quantiles give the highest share that passes: the spread is
    that of the upper quartile or, up to a bound that keeps junk from widening
    it, of the highest tenth.  A small
    source takes its language's thresholds, and no threshold is laxer than
    its language's own, so a source full of junk can't vouch for itself.
    Documents that fail the base rules (under 50 words, or more than half of
    the words repeated) are rejected anyway and don't enter the sketches.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; null languages
    and sources form groups of their own.  A null text has zero words and
    fails.  Repeated rows each get their verdict.  An empty table gives no rows.
    """
    counted = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    words = F.greatest("n_words", F.lit(1))
    rated = stored(counted.select(
        "*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / words).alias("symbols"), (F.col("n_dup_lines") / words * 10).alias("dup_lines"),
        (F.col("n_repeat_words") / words).alias("repeats"), F.abs(F.ln(F.greatest("word_chars", F.lit(1)) / words) - F.ln(F.lit(5.0))).alias("odd_length"),
    ), "quality-counts")
    sketches = rated.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in SHARES))

    def limit(share: str) -> Column:
        middle, upper, outer = (F.kll_sketch_get_quantile_double(share, F.lit(q)) for q in (0.5, 0.75, 0.9))
        return middle + REACH * F.greatest(upper - middle, F.least(outer - middle, F.lit(OUTER_SPREAD)), F.lit(SHARES[share]))

    own = sketches.select("lang", "source", *(F.when(F.col("n") >= OWN_SKETCH, limit(c)).alias(f"{c}_own") for c in SHARES))
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(c) for c in SHARES)) \
        .select(F.col("lang").alias("of"), *(limit(c).alias(f"{c}_all") for c in SHARES))
    limits = own.join(merged, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *(F.least(f"{c}_own", f"{c}_all").alias(f"{c}_limit") for c in SHARES))
    within = F.lit(True)
    for c in SHARES:
        within &= F.col(c) <= F.col(f"{c}_limit")
    return rated.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left") \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))) \
        .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
