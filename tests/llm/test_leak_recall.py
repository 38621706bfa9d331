"""Edited copies of test items against an alignment of every document with every item.

All texts in this file are made up for the tests.
"""

import random

import numpy as np
import pytest

from enumera.llm import decontamination


@pytest.mark.parametrize("exact", [0, 3])
@pytest.mark.parametrize(("words", "changed"), [(8, 2), (10, 3), (12, 4), (15, 5), (30, 10)])
def test_edited_copies_are_found(spark, words, changed, exact):
    rng = random.Random(words)
    items = [[f"t{rng.randrange(3000)}" for _ in range(words)] for _ in range(100)]
    texts = [" ".join(item) for item in items for _ in range(exact)]
    want = set()
    for k, item in enumerate(items):
        copy = list(item)
        for at in rng.sample(range(words), changed):
            copy[at] = f"new{rng.randrange(10**6)}"
        codes = {w: i for i, w in enumerate({*item, *copy})}
        points, _, _ = decontamination.align([np.array([codes[w] for w in item])], [np.array([codes[w] for w in copy])])
        if points[0] >= 0.5 * words:
            want.add((len(texts), k))
        texts.append(" ".join([f"a{rng.randrange(9000)}" for _ in range(20)] + copy + [f"b{rng.randrange(9000)}" for _ in range(20)]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len(want) >= 50 and len(want & got) >= 0.95 * len(want)


def test_filter_holds_its_own_and_few_others():
    rng = np.random.default_rng(1)
    own, others = (rng.integers(-(2**63), 2**63 - 1, 50_000) for _ in range(2))
    bloom = decontamination.bloom_filter(own)
    assert len(decontamination.may_hold(bloom, own)) == len(own)
    assert len(decontamination.may_hold(bloom, others)) <= len(others) / 200
    assert not len(decontamination.may_hold(decontamination.bloom_filter(own[:0]), others))
