"""Spelling variants, importance resampling and token files against plain Python.

All texts in this file are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enumera.llm import resampling, spelling, token_files
from enumera.llm.tokens import tokenizer_dir

ODD = ["", None, "a", " ", "A  b\n\n c", "x  y 　z ÉCOLE", "don't 'surely'\t\0\x1c ok 1st 2nd", "<|endoftext|> é <|startoftext|>a" * 3, "naïve Naïve #1 ",
       "ok " * 30, "ok " * 30, "éa ́b ΑΣ σ"]
BIG = (1 << 60) + 1  # a double can't hold it


def documents(spark, rows):
    """Documents with an id, a text, and columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"id": F.lit("x"), "n": F.lit(1.5), "part": F.lit("p"), "rank": F.lit(True), "score": F.lit("s"), "ids": F.lit(0)})


def texts(seed: int, n: int) -> list[str]:
    """Texts of invented words, some of them with a letter replaced, left out or added."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abeélnorst") for _ in range(rng.randrange(6, 10))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaab", "ab" * 600]

    def word() -> str:
        w = stems[min(len(stems) - 1, int(rng.expovariate(0.12)))]
        at = rng.randrange(len(w))
        return rng.choice([w] * 12 + [w.upper(), w[:at] + w[at + 1 :], w[:at] + "t" + w[at:], w[:at] + "é" + w[at + 1 :]])

    return [" ".join(word() for _ in range(60)) for _ in range(n)]


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_spelling_variants_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 100)
    monkeypatch.setattr(spelling, "ROTATIONS", 1000)
    rows = [*ODD, *texts(1, 300)]
    lower = [(t or "").translate({k: k + 32 for k in range(65, 91)}) for t in rows]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    close = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: c[0] if c and counts[c[0]] >= 5 * counts[w] else None for w, c in close.items()}
    got = spelling.spelling_variants(documents(spark, list(enumerate(rows)))).collect()
    assert len(got) == len(counts) > 60 and sum(f is not None for f in form.values()) > 20
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root) == (counts[r.word], len(close[r.word]), form[r.word], root)
        assert r.form_n == (counts[r.form] if r.form else None)


def test_forms_are_followed_over_several_steps(spark):
    chain = ["banane", "banana", "bananas", "bananos", "bonanos"]
    text = " ".join(w for k, w in enumerate(chain) for _ in range(5 ** (k + 1)))
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(documents(spark, [(1, text)])).collect()}
    assert got == {w: (f, "bonanos") for w, f in zip(chain, [*chain[1:], None])}


def drawn_by_hand(rows, target, percent=25, least=20, seed=7):
    def features(text):
        word = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        return len(word), [zlib.crc32(f.encode()) % 10_000 for f in word + [f"{a} {b}" for a, b in zip(word, word[1:])]]

    found = [features(t) for _, t in rows]
    s, t = Counter(b for _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for (doc, _), (words, f) in zip(rows, found):
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out.append([doc, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fitting = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for k, r in enumerate(fitting[: percent * len(fitting) // 100]):
        r[5] = k + 1
    return sorted(map(tuple, out), key=str)


def test_importance_draw_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE_CHARS", 500)
    rows = [*enumerate([*ODD, *texts(2, 60)]), (None, texts(3, 1)[0]), (BIG, texts(4, 1)[0])]
    target = [*texts(5, 5), None, ""]
    docs, wanted = documents(spark, rows).repartition(5), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.weigh_and_draw(docs, wanted).select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got), key=str) == drawn_by_hand(rows, target)
    kept = resampling.resample(docs, wanted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.rank} - {None}


def test_draw_prefers_what_the_target_holds(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(f"{'cs'[k % 10 == 0]}{rng.randrange(300)}" for _ in range(100))) for k in range(400)]
    wanted = spark.createDataFrame([(" ".join(f"s{rng.randrange(300)}" for _ in range(6000)),)], "text string")
    kept = resampling.resample(documents(spark, rows), wanted, percent=10).collect()
    # A tenth of the documents is like the target; noise leaves some of the others in, too.
    assert len(kept) == 40 and sum(r.doc_id % 10 == 0 for r in kept) > 3 * 4


def test_words_apart_from_their_punctuation_give_the_vocabularys_ids():
    path = os.path.join(tokenizer_dir(), token_files.VOCABULARY)
    reference, encoder, rng = Tokenizer.from_file(path), token_files.WordEncoder(path), random.Random(8)
    marks = ["don't", "Élan", "ß", "ÿ", "×", "e\u0301", "\u0301", "'s", "'", "’", "12", ".", ",'t", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "Σ", "日本", "\xa0", "\u2028", "\r", "\x1f", "_", "ª"]
    for _ in range(3000):
        text = "".join(rng.choice([*marks, "Word", "naïve", " ", "\n"]) for _ in range(rng.randrange(1, 12)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_of_many_texts_are_encoded_once_and_together(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 300)
    monkeypatch.setattr(token_files, "TOGETHER", 7)
    path = os.path.join(tokenizer_dir(), token_files.VOCABULARY)
    reference, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    for seed in range(8):
        rows = [*ODD, *texts(seed, 20), *(t.title().replace(" ", ", ") for t in texts(seed, 20))]
        ids, ends = encoder.encode_all(pa.array(rows), (1,))
        want = [[*reference.encode(t or "", add_special_tokens=False).ids, 1] for t in rows]
        assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want and ends[-1] == len(ids)
    # Capitals and punctuation make no new words.
    encoder.clear()
    encoder.encode("some words")
    known = len(encoder)
    encoder.encode("Some WORDS some Words")
    assert len(encoder) == known
    encoder.encode("Some, words, WORDS, some,")
    assert len(encoder) == known + 1


def test_token_files_round_trip(spark, tmp_path):
    rows = [*enumerate([*ODD, *texts(7, 40), "many  " * 3000]), (None, "no id"), (BIG, "large id"), (5, "a repeated id")]
    path = token_files.write_token_files(documents(spark, rows).repartition(6), str(tmp_path / "tokens"))
    reference = Tokenizer.from_file(os.path.join(tokenizer_dir(), token_files.VOCABULARY))
    want = Counter((k, tuple([*reference.encode(t or "", add_special_tokens=False).ids, 1])) for k, t in rows)
    read = token_files.read_token_files(spark, path)
    got = sorted(read.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    assert [r.doc_id for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    for r, d in zip(got, sorted(token_files.token_digests(read).collect(), key=lambda r: r.start)):
        assert (d.doc_id, d.n_tokens, d.ids_crc32) == (r.doc_id, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
    plan = read.where(F.col("doc_id") == BIG)._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[.*EqualTo\(doc_id", plan) and read.where(F.col("doc_id") == BIG).count() == 1


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, [(1, "a")]).limit(0)
    assert spelling.spelling_variants(docs).count() == 0
    assert resampling.weigh_and_draw(docs, docs).count() == 0 == resampling.resample(docs, docs).count()
    assert token_files.read_token_files(spark, token_files.write_token_files(docs, str(tmp_path / "none"))).count() == 0
    assert resampling.weigh_and_draw(documents(spark, [(1, "a b")]), docs).first().n_features == 3
