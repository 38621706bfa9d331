"""Words that tasks don't hold choose their class too, and the scores stay probabilities.

All texts are made up for the tests.
"""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from enumera.llm import class_model


def score(spark, texts, training):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return class_model.score_texts(docs, F.col("doc_id") < training).where(F.col("doc_id") >= training)


def test_a_word_beyond_the_held_ones_chooses_its_class(spark, monkeypatch):
    # The word before tells the kind of the next one; the endings don't.
    monkeypatch.setattr(class_model, "HELD_WORDS", 5)
    rng = random.Random(5)
    texts = [" ".join(f"{kind} {kind}{rng.randrange(500)}xyz" for kind in rng.choices("ab", k=100)) for _ in range(400)]

    def gain():
        return score(spark, texts, 360).agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]

    chosen = gain()
    monkeypatch.setattr(class_model, "LEAST", 10**9)
    # Knowing the kind halves the choice for every other word: log10(2) / 2 a word.
    assert chosen - gain() > 0.13


@pytest.mark.parametrize("held", [200_000, 20])
def test_probabilities_of_all_short_texts_add_up(spark, monkeypatch, held):
    monkeypatch.setattr(class_model, "HELD_WORDS", held)
    rng = random.Random(1)
    words = [f"{'ab'[k % 2]}{k}" for k in range(60)]
    texts = [" ".join(words[2 * int(30 * rng.random() ** 2) + k % 2] for k in range(rng.randrange(1, 5))) for _ in range(2000)]
    got = score(spark, [*texts, *words, "", *(f"{a} {b}" for a in words for b in words)], 2000).collect()
    assert all(r.n_known == r.n_tokens for r in got)
    # These are all texts of up to two words.  An end follows two of five words, whichever they are: 0.4 + 0.6 * 0.4.
    assert sum(10**r.score for r in got) == pytest.approx(0.64, abs=0.03)


def test_neighbours_are_added_up_over_all_tasks(spark):
    # Units from 512 to 519 are words that choose a class; the others have a fixed one.
    words, first = class_model.WORDS + 8, class_model.WORDS
    rng = random.Random(3)
    label = np.array([rng.randrange(class_model.CLASSES) for _ in range(words + class_model.ENDINGS)])
    runs = [[rng.randrange(first - 4, words + 4) for _ in range(rng.randrange(1, 40))] for _ in range(200)]
    steps, near = class_model._tally(spark.createDataFrame([(r,) for r in runs], "units array<int>").repartition(5), label, words)
    pairs = [pair for run in runs for pair in pairwise(run)]
    beside = Counter((a, label[b]) for a, b in pairs if first <= a < words)
    beside += Counter((b, class_model.CLASSES + label[a]) for a, b in pairs if first <= b < words)
    found = [(r.word, b, n) for r in near.collect() for b, n in zip(r.beside, r.n, strict=True)]
    assert sorted(found) == sorted((*key, n) for key, n in beside.items())
    assert {(a, b): n for (a, b), n in np.ndenumerate(steps) if n} == Counter((label[a], label[b]) for a, b in pairs)
