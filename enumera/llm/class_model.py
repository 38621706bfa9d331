"""Language-model scores from word classes: class transitions times the words that a class emits.

Exchange clustering puts words into classes so that the class of a word tells
most about the class of the next.  The most frequent words and the endings of
all others start the classes.  Then every word that occurs often enough moves
to the class that suits its own neighbours best.  Very rare and unseen words
stay with their ending, so every word has a class.

Tasks hold only the most frequent words.  All others choose in a distributed
pass, each by the classes that come before it, and their classes stay in a
table.  To the word after it, such a word counts as a member of its ending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import map_frames, mixed, slices, stored, word_hashes
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Words that start the classes one by one, ending groups of the others, and classes.
WORDS, ENDINGS, CLASSES = 512, 256, 48
#: The most frequent words whose counts and classes every task holds; those of the others are joined.
HELD_WORDS = 200_000
#: Occurrences from which a word gets a class of its own choice, how often all words choose, and units in a stored run.
LEAST, ROUNDS, RUN = 10, 3, 256
#: Runs that a task takes apart at once; the arrays for their units take up to about 20 KB for each.
RUNS_AT_ONCE = 1000
#: Added to every count of a word, and to every count of a class transition.
SMOOTH, SMOOTH_STEP = 0.1, 0.5
#: Bytes of an ending, and the token that ends a text: a number that stands for no word.
LAST_BYTES, END = 3, np.int64(-1)


def _coded(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with the end tokens: ``(codes, word hashes by code, ending groups by code, where each text begins)``."""
    word, counts, last = word_hashes(texts, LAST_BYTES)
    stops = np.cumsum(counts)
    codes, word = pd.factorize(np.insert(word.view(np.int64), stops, END))
    ending = np.zeros(len(word), np.int32)
    ending[codes] = np.insert((mixed(last) % np.uint64(ENDINGS)).astype(np.int32), stops, 0)
    return codes, word, ending, (stops + np.arange(len(stops)) - counts).astype(np.int64)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []

    def merged() -> pd.DataFrame:
        return pd.concat(held).groupby("word", as_index=False).agg({"ending": "first", "n": "sum"})

    for batch in batches:
        for part in slices(batch):
            codes, word, ending, _ = _coded(part["text"])
            held.append(pd.DataFrame({"word": word, "ending": ending, "n": np.bincount(codes, minlength=len(word))}))
            if sum(map(len, held)) > 2_000_000:
                held = [merged()]
                if len(held[0]) > 1_000_000:
                    yield held.pop()
    if held:
        yield merged()


def _find(head: tuple, words: int, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(count, unit)`` of each word, looked up among the held ``(words in order, counts, ranks)``.

    The count is 0 for a word that is not held.
    """
    held_word, n, rank = head
    if not len(held_word):
        return np.zeros(len(word)), words + ending
    at = np.minimum(np.searchsorted(held_word, word), len(held_word) - 1)
    held = held_word[at] == word
    return np.where(held, n[at], 0), np.where(held & (rank[at] < words), rank[at], words + ending)


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """The class of every unit, given how often each unit follows each other one.

    Starts from classes dealt out by frequency and moves one unit at a time to
    the class that raises the likelihood of the class bigrams most, until a
    sweep moves none.  Equal gains go to the lowest class.
    """
    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    label = np.empty(len(pairs), np.int64)
    label[np.argsort(-size, kind="stable")] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-size, kind="stable"):
            if not size[u]:
                break
            own, loop = label[u], pairs[u, u]
            after = np.bincount(label, pairs[u], classes)
            before = np.bincount(label, pairs[:, u], classes)
            after[own] -= loop
            before[own] -= loop
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= loop
            rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
            # Joining class k changes row k, column k, their crossing and both totals.
            gain = (_gain(table + after) - _gain(table)).sum(axis=1) + (_gain(table + before[:, None]) - _gain(table)).sum(axis=0)
            cross, both = table.diagonal(), after + before + loop
            gain += _gain(cross + both) - _gain(cross + after) - _gain(cross + before) + _gain(cross)
            gain -= _gain(rows + after.sum() + loop) - _gain(rows) + _gain(columns + before.sum() + loop) - _gain(columns)
            best = int(np.argmax(gain)) if gain.max() > gain[own] + 1e-6 else own
            table[best] += after
            table[:, best] += before
            table[best, best] += loop
            moved += best != own
            label[u] = best
        if not moved:
            break
    return label


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every unit in the runs that has a next one, and that next one, for :data:`RUNS_AT_ONCE` at a time."""
    for batch in batches:
        for k in range(0, len(batch), RUNS_AT_ONCE):
            runs = batch["units"].iloc[k : k + RUNS_AT_ONCE]
            unit = np.concatenate(runs.to_list()).astype(np.int64)
            inner = np.ones(len(unit), bool)
            inner[np.cumsum([0, *runs.map(len)])[:-1]] = False
            second = np.flatnonzero(inner)
            yield unit[second - 1], unit[second]


def _listed(near: DataFrame) -> DataFrame:
    """One row for each word, with its ``beside`` and ``n`` as arrays."""
    return near.groupBy("word").agg(F.collect_list("beside").alias("beside"), F.collect_list("n").alias("n"))


def _tally(runs: DataFrame, label: np.ndarray, words: int) -> tuple[np.ndarray, DataFrame]:
    """How often each class follows each other one, and the classes beside each word: ``(word, beside, n)`` with arrays.

    ``beside`` is the class after the word, or the number of classes plus the class before it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, near = np.zeros(CLASSES * CLASSES, np.int64), np.zeros(words * 2 * CLASSES, np.int32)
        for left, right in _steps(batches):
            table += np.bincount(label[left] * CLASSES + label[right], minlength=len(table))
            for word, beside in ((left, label[right]), (right, CLASSES + label[left])):
                free = (word >= WORDS) & (word < words)
                key, n = np.unique(word[free] * 2 * CLASSES + beside[free], return_counts=True)
                near[key] += n.astype(np.int32)
        # Numbers below 0 stand for the classes themselves, with the classes after them.
        yield pd.DataFrame({"word": np.repeat(-1 - np.arange(CLASSES), CLASSES), "beside": np.tile(np.arange(CLASSES), CLASSES), "n": table})
        for k in range(0, len(near), 1_000_000):
            key = k + np.flatnonzero(near[k : k + 1_000_000])
            yield pd.DataFrame({"word": key // (2 * CLASSES), "beside": key % (2 * CLASSES), "n": near[key]})

    # Every task counts most words, so one shuffle by word adds up the counts and lists them.
    counted = runs.mapInPandas(count, "word int, beside int, n long").repartition("word").groupBy("word", "beside").agg(F.sum("n").alias("n"))
    counted = stored(_listed(counted), "class-neighbours")
    steps = counted.where("word < 0").toPandas()
    table = np.zeros((CLASSES, CLASSES))
    for word, beside, n in steps.itertuples(index=False):
        table[-1 - word, beside] = n
    return table, counted.where("word >= 0")


def _choose(near: DataFrame, table: np.ndarray) -> DataFrame:
    """The class that makes each word's listed neighbours most likely: ``(word, label)``."""
    after = np.log(table.T + SMOOTH_STEP) - np.log(table.sum(axis=1) + 1)
    before = np.log(table + SMOOTH_STEP) - np.log(table.sum(axis=0) + 1)
    weight = np.concatenate([after, before])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = np.repeat(np.arange(len(batch)), batch["n"].map(len))
            key = row * 2 * CLASSES + np.concatenate([*batch["beside"], np.empty(0, np.int64)]).astype(np.int64)
            n = np.bincount(key, np.concatenate([*batch["n"], np.empty(0)]), len(batch) * 2 * CLASSES).reshape(len(batch), -1)
            yield pd.DataFrame({"word": batch["word"], "label": (n @ weight).argmax(axis=1)})

    return near.mapInPandas(best, "word long, label int")


def _likelihood(table: np.ndarray) -> float:
    return _gain(table).sum() - _gain(table.sum(axis=0)).sum() - _gain(table.sum(axis=1)).sum()


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of every text under a class bigram model.

    The model learns from all rows for which ``training`` holds.  The probability
    of a token is that of its class after the previous token's class, times
    that of the word within its class; an end token closes every text and
    stands before its first word.  ``base_score`` is the same under word
    frequencies alone.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and the two scores.  Null texts count as empty and hold
    one end token.  Rows that repeat a
    ``doc_id`` are scored each.  An empty table gives no rows, and without
    training rows every word is equally unlikely.

    Each task holds the counts and classes of the most frequent words only.
    The other words of a text are joined to theirs, and since no rare word is
    a hot key, the join is even.
    """
    spark = docs.sparkSession
    train = docs.where(training).select("text")
    vocabulary = stored(train.mapInPandas(_count_words, "word long, ending int, n long").groupBy("word")
                        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A coarse histogram gives the least count of a held word, so that only held words reach the driver.
    size = F.floor(8 * F.log2("n"))
    above = vocabulary.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fitting = above["size"][above["count"].cumsum() <= HELD_WORDS]
    head = vocabulary.where(size >= int(fitting.min())).toPandas() if len(fitting) else vocabulary.limit(0).toPandas()
    head = head.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    order = np.argsort(head["word"].to_numpy())
    held = spark.sparkContext.broadcast((head["word"].to_numpy()[order], head["n"].to_numpy()[order], order))
    words = max(WORDS, int((head["n"] >= LEAST).sum()))
    # Where each unit belongs among those that start the classes.
    start = np.concatenate([np.arange(WORDS), WORDS + head["ending"].to_numpy(int)[WORDS:words], WORDS + np.arange(ENDINGS)])
    width = WORDS + ENDINGS

    def to_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                codes, word, ending, _ = _coded(part["text"])
                unit = _find(held.value, words, word, ending)[1][codes].astype(np.int32)
                # Texts follow each other, so an end token stands before each first word; runs share their edges.
                unit = np.concatenate([unit[-1:], unit])
                yield pd.DataFrame({"units": [unit[k : k + RUN + 1] for k in range(0, len(unit) - 1, RUN)]})

    runs = stored(train.mapInPandas(to_units, "units array<int>"), "units")

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(width * width, np.int64)
        for left, right in _steps(batches):
            pairs += np.bincount(start[left] * width + start[right], minlength=len(pairs))
        used = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": used, "n": pairs[used]})

    counted = runs.mapInPandas(count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(width * width)
    pairs[counted["pair"]] = counted["n"]
    label = exchange_classes(pairs.reshape(width, width))[start]
    steps, near = _tally(runs, label, words)
    for more in reversed(range(ROUNDS if words > WORDS else 0)):
        chosen = _choose(near, steps).toPandas()
        moved = label.copy()
        moved[chosen["word"]] = chosen["label"]
        # Neighbours are counted for the next round to choose by, and the last has none.
        after, near = _tally(runs, moved, words if more else 0)
        # All words choose at once, so a round can also make things worse; then the last one stands.
        if _likelihood(after) <= _likelihood(steps):
            break
        label, steps = moved, after
    # Words and tokens of each class; the words of an ending are counted without those clustered alone.
    kinds = np.zeros(words + ENDINGS)
    endings = vocabulary.groupBy("ending").count().toPandas()
    kinds[words + endings["ending"].to_numpy(int)] = endings["count"]
    alone = head.iloc[:words]
    kinds[: len(alone)] = 1
    np.subtract.at(kinds, words + alone["ending"].to_numpy(int), 1)
    kinds = np.bincount(label, kinds, CLASSES)

    def find_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                codes, word, ending, _ = _coded(part["text"])
                count, unit = _find(held.value, words, word, ending)
                kind = label[unit][codes]
                free = count[codes] == 0
                near = pd.DataFrame({"word": word[codes[free]], "beside": CLASSES + np.roll(kind, 1)[free]})
                yield near.value_counts(sort=False).rename("n").reset_index()

    others = vocabulary.where((size < int(fitting.min())) if len(fitting) else F.lit(True)) \
        .select("word", "n", F.element_at(F.lit(label[words:].tolist()), F.col("ending") + 1).alias("old"))
    frequent, chosen = others.where(F.col("n") >= LEAST), None
    others = others.withColumn("label", F.col("old"))
    if not frequent.isEmpty():
        near = stored(train.mapInPandas(find_before, "word long, beside int, n long").groupBy("word", "beside").agg(F.sum("n").alias("n"))
                      .join(frequent.select("word", "old"), "word"), "rare-neighbours")
        chosen = stored(_choose(_listed(near), steps), "rare-classes")
        moved = near.join(chosen, "word").groupBy("old", "label", "beside").agg(F.sum("n").alias("n")).toPandas().astype(int)
        changed = frequent.join(chosen, "word").groupBy("old", "label").count().toPandas().astype(int)
        for column, sign in (("old", -1), ("label", 1)):
            np.add.at(steps, (moved["beside"] - CLASSES, moved[column]), sign * moved["n"])
            np.add.at(kinds, changed[column], sign * changed["count"])
        others = others.drop("label").join(chosen, "word", "left").withColumn("label", F.coalesce("label", "old"))
    tokens = steps.sum(axis=0)
    share = (tokens + 1) / (steps.sum() + CLASSES)
    steps = np.log10((steps + SMOOTH_STEP * CLASSES * share) / (steps.sum(axis=1, keepdims=True) + SMOOTH_STEP * CLASSES))
    spread = np.log10(tokens + SMOOTH * (kinds + 1))
    steps -= spread
    base = np.log10(total + SMOOTH * (distinct + 1))
    unseen = float(np.log10(SMOOTH))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, done = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for part in slices(batch):
                codes, word, ending, starts = _coded(part["text"])
                count, unit = _find(held.value, words, word, ending)
                kind, count = label[unit][codes], count[codes]
                before = np.roll(kind, 1)  # The last token ends a text, as the one before the first does.
                n = np.diff(np.append(starts, len(codes)))
                row = np.repeat(np.arange(len(part)), n)
                rare = count == 0
                tail = pd.DataFrame({"row": row[rare], "word": word[codes[rare]], "before": before[rare]}).value_counts(sort=False).reset_index()
                cuts = np.searchsorted(tail["row"].to_numpy(), np.arange(1, len(part)))
                yield pd.DataFrame({
                    "row": task + done + np.arange(len(part)), "doc_id": part["doc_id"], "n_tokens": n,
                    "n_known": np.add.reduceat(count > 0, starts, dtype=np.int64),
                    "emitted": np.add.reduceat(np.where(count > 0, np.log10(count + SMOOTH), unseen), starts),
                    "stepped": np.add.reduceat(steps[before, kind], starts),
                    "rare": np.split(tail["word"].to_numpy(), cuts), "before": np.split(tail["before"].to_numpy(), cuts), "times": np.split(tail["count"].to_numpy(), cuts)})
                done += len(part)

    texts = stored(map_frames(
        docs.select("doc_id", "text"), score, "row long, doc_id long, n_tokens long, n_known long, emitted double, stepped double, rare array<long>, before array<int>, times array<long>"), "scores")

    @F.pandas_udf("double")
    def step_change(before: pd.Series, old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series(steps[before, new] - steps[before, old])

    change = step_change("before", "old", "label") if chosen else F.lit(0.0)
    found = (texts.select("row", F.explode(F.arrays_zip("rare", "before", "times")).alias("t"))
             .select("row", F.col("t.rare").alias("word"), "t.before", "t.times").join(others, "word").groupBy("row").agg(
                 F.sum("times").alias("seen"), F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTH) - unseen)).alias("more"),
                 F.sum(F.col("times") * change).alias("moved")))
    emitted = F.col("emitted") + F.coalesce("more", F.lit(0.0))
    return texts.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (emitted - F.col("n_tokens") * float(base)).alias("base_score"), (emitted + F.col("stepped") + F.coalesce("moved", F.lit(0.0))).alias("score"))
