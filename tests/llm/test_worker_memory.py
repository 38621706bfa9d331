"""Memory that a task needs for the words of a large batch."""

import tracemalloc

import numpy as np
import pandas as pd

from enumera.llm.class_model import RUN, _steps
from enumera.llm.text import slices, word_hashes


def test_word_arrays_of_a_batch_stay_small():
    batch = pd.DataFrame({"text": ["some words of a long text " * 80] * 4000})
    tracemalloc.start()
    try:
        words = sum(len(word_hashes(part["text"])[0]) for part in slices(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 4000 * 80 * 6
    assert peak < 80 << 20


def test_steps_between_units_of_a_large_batch_stay_small():
    run = np.arange(RUN + 1, dtype=np.int32)
    batch = pd.DataFrame({"units": [run] * 10_000})
    tracemalloc.start()
    try:
        steps = 0
        for left, right in _steps(iter([batch])):
            assert (right == left + 1).all()
            steps += len(left)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert steps == 10_000 * RUN
    assert peak < 24 << 20
