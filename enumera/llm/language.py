"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from enumera.llm.text import map_frames, slices, stored
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Sizes of the n-grams, hash buckets, and texts per language that the model learns from.
GRAMS, BUCKETS, TEXTS_PER_LANGUAGE = (1, 2, 3), 1 << 16, 5_000
#: The language of a text without letters.
UNDETERMINED = "und"


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, one column per size, and where each text begins.

    Every text is followed by two spaces, so that no n-gram spans two texts.
    """
    chars = np.frombuffer("".join(t.lower() + "  " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(texts.str.len().to_numpy() + 2) if len(chars) == texts.str.len().sum() + 2 * len(texts) else \
        np.cumsum([len(t.lower()) + 2 for t in texts])
    wide = np.concatenate([chars, np.full(max(GRAMS), 32, np.uint32)])
    columns = []
    for n in GRAMS:
        h = np.full(len(chars), n, np.uint32)
        for k in range(n):
            h = (h ^ wide[k : k + len(chars)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        columns.append(h & np.uint32(BUCKETS - 1))
    return np.stack(columns), np.concatenate([[0], ends[:-1]]).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch):
            for lang, rows in part.groupby("lang"):
                grams, _ = _grams(rows["text"])
                counts[lang] = counts.get(lang, 0) + np.bincount(grams.ravel(), minlength=BUCKETS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": n[used]})


def fit_language_model(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn ``(languages, log-probability matrix)`` from ``text`` and ``lang``.

    At most about ``texts_per_language`` texts of each language are read, chosen
    by a hash of the text.  Rows without a language are left out.  The matrix
    has a row per hash bucket and a column per language, so its size doesn't
    depend on the corpus.
    """
    known = docs.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    # Written first, so that Spark knows its size and needn't shuffle the texts by language.
    rate = stored(known.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("rate")), "language-rates")
    chosen = known.join(rate, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20))
    counts = (chosen.select("text", "lang").mapInPandas(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, max(1, len(languages))), 0.5)
    matrix[counts["bucket"], np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else 0] += counts["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The most probable language of every whole text, with its posterior probability.

    Returns the columns of ``docs`` but ``text``, with ``lang_pred`` and
    ``score``, which replace columns of these names.  A null text, or one without letters, gets ``und`` with score 0,
    as do all texts if the model has seen no language.  Ties go to the first
    language by name.
    """
    names, held = model[0], docs.sparkSession.sparkContext.broadcast(model[1])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = held.value
        for batch in batches:
            for part in slices(batch):
                grams, starts = _grams(part["text"])
                total = np.zeros((len(part), matrix.shape[1]))
                for column in grams:
                    total += np.add.reduceat(matrix[column], starts, axis=0, dtype=np.float64)
                total = np.exp(total - total.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                known = np.array([any(map(str.isalpha, text)) for text in part["text"]]) & bool(names)
                yield part.drop(columns="text").assign(
                    lang_pred=np.where(known, np.array([*names, UNDETERMINED], object)[np.where(known, best, -1)], UNDETERMINED),
                    score=np.where(known, 1 / total.sum(axis=1), 0.0))

    docs = docs.drop("lang_pred", "score")
    kept = [f for f in docs.schema if f.name != "text"]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_frames(docs, predict, schema)
