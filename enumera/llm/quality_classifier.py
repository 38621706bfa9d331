"""Quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from enumera.llm.text import map_frames, slices, utf8
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Labelled texts that the model learns from at most, and the score from which a text counts as good.
LABELLED_TEXTS, THRESHOLD = 20_000, 0.7
#: Weight of the pooled covariance, and of its diagonal's mean, in each class covariance.
POOLED, ROUND = 0.1, 0.02

MARKS = {"symbols": b"#*$%&|<>{}[]\\^~_=+@", "stops": b".,;:", "calls": b"!?", "digits": b"0123456789",
         "capitals": bytes(range(65, 91)), "breaks": b"\n"}


def statistics(text: str) -> list[float]:
    """Numbers that describe a text, transformed so that each is roughly normal within a class."""
    raw = utf8(text)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n, size = len(words), len(raw)
    shares = [np.sqrt((counts[list(marks)].sum()) / (size + 20)) for marks in MARKS.values()]
    pairs = len(set(zip(words, words[1:])))
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words)
    return [*shares, np.log1p(n), np.log((size - counts[32] + 50) / (n + 10)),
            np.sqrt((n - len(set(words))) / (n + 10)), np.sqrt((max(0, n - 1) - pairs) / (n + 10)), np.sqrt(marked / (n + 10))]


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices(batch):
            yield pd.DataFrame({"quality": part["quality"], "x": [statistics(t) for t in part["text"]]})


class QuadraticDiscriminant:
    """Mean, inverse Cholesky factor and log-determinant of each class, and the calibration of their difference."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.centre) / self.scale
        pooled = sum(np.cov(x[y == c].T, bias=True) * (y == c).mean() for c in (0, 1))
        self.classes = []
        for c in (0, 1):
            own = np.cov(x[y == c].T, bias=True)
            own = (1 - POOLED) * own + POOLED * pooled
            own = (1 - ROUND) * own + ROUND * np.trace(own) / len(own) * np.eye(len(own))
            factor = np.linalg.cholesky(own)
            self.classes.append((x[y == c].mean(axis=0), np.linalg.inv(factor), np.log(np.diag(factor)).sum(), np.log((y == c).mean())))
        self.slope, self.shift = 1.0, 0.0
        d = self.difference(x * self.scale + self.centre)
        for _ in range(50):
            # Newton steps of a logistic fit with a small penalty, so that separable classes stay finite.
            p = 1 / (1 + np.exp(-np.clip(self.slope * d + self.shift, -30, 30)))
            w, design = p * (1 - p) + 1e-9, np.stack([d, np.ones_like(d)])
            step = np.linalg.solve((design * w) @ design.T + np.eye(2) * 1e-2, design @ (y - p) - 1e-2 * np.array([self.slope, self.shift]))
            self.slope, self.shift = self.slope + np.clip(step[0], -1, 1), self.shift + np.clip(step[1], -1, 1)

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, drawn in at the far ends."""
        x = (x - self.centre) / self.scale
        bad, good = (prior - log_det - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, log_det, prior in self.classes)
        return np.arcsinh(good - bad)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.shift, -30, 30)))


def fit_quality_model(labelled: DataFrame, texts: int = LABELLED_TEXTS) -> QuadraticDiscriminant | float:
    """Learn from ``text`` and ``quality`` (0 or 1) of at most about ``texts`` rows, chosen by a hash of ``doc_id`` and text.

    Copies of a text are chosen one by one, so they keep their share.  Rows without a label are left out.  If a class has under two rows, the
    model is a constant: the share of label 1, or a half without any labels.
    """
    known = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)")
    rate = texts / max(1, known.count())
    if rate < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < rate * (1 << 20))
    rows = known.mapInPandas(_measure, "quality int, x array<double>").toPandas()
    y = rows["quality"].to_numpy(int)
    if min(np.bincount(y, minlength=2)) < 2:
        return float(y.mean()) if len(y) else 0.5
    return QuadraticDiscriminant(np.stack(rows["x"]), y)


def _scores(texts: pd.Series, model: QuadraticDiscriminant | float) -> np.ndarray:
    return np.full(len(texts), model) if isinstance(model, float) else model.score(np.array([statistics(t) for t in texts]))


def keep_good_documents(docs: DataFrame, model: QuadraticDiscriminant | float, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged; null texts count as empty."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"].to_pandas().fillna(""), model) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, model: QuadraticDiscriminant | float, threshold: float = THRESHOLD) -> DataFrame:
    """Replace ``text`` by ``score`` (near 1: good) and ``predicted`` (1 from ``threshold`` on).

    Null texts count as empty, and empty texts are scored like others.  Other
    columns and repeated rows stay; existing columns named ``score`` and
    ``predicted`` are replaced.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                values = _scores(part["text"], model)
                yield part.drop(columns="text").assign(score=values, predicted=(values >= threshold).astype(np.int32))

    docs = docs.drop("score", "predicted")
    kept = [f for f in docs.schema if f.name != "text"]
    return map_frames(docs, score, StructType([*kept, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))
