"""The text operators against brute force, exact round trips and held-out rows.

All texts and conversations in this file are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enumera.llm import (
    class_model,
    components,
    conversations,
    decontamination,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
)
from enumera.llm.tokens import Encoder, tokenizer_dir

ODD = ["", None, "a", " ", "a  b\n\n c", "x  y 　z", "don't 'surely'\t\0 ok ", "<|endoftext|> é" * 3, "one two " * 400]


def prose(seed: int, n: int, stem: str = "w") -> str:
    rng = random.Random(seed)
    return " ".join(f"{stem}{rng.randrange(5000)}" for _ in range(n))


def documents(spark, texts, lang="en", source="s"):
    rows = [(k, t, lang, source if k % 3 else None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("hash", F.lit(1)).withColumn("n", F.lit(2))


def test_encoder_gives_the_vocabularys_ids():
    reference = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    for special in (True, False):
        reference.encode_special_tokens = not special
        encoder = Encoder(tokenizer_dir(), special=special)
        for text in [t for t in ODD if t is not None] + [" a", "a ", "a \nb", "\n", "a.\nB c", "a  <|endoftext|>  b\n<|endoftext|>", "<|endof text|>"]:
            assert np.frombuffer(encoder.encode(text), "<u2").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_cover_every_document_once(spark):
    texts = [*ODD, *(prose(k, 50 * k) for k in range(40))]
    rows = packing.pack_documents(documents(spark, texts), block_tokens=20_000).collect()
    encoder = Encoder(tokenizer_dir(), special=True)
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == encoder.encode(text or "") + packing.END
        assert all(r.length == len(r.ids) // 2 and r.ids_crc32 == zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 1 + sum(r.length for r in rows) / 20_000 + 1


def test_packing_keeps_source_shares_in_every_window(spark):
    df = spark.createDataFrame([(k, prose(k, 300), "a" if k % 4 else "b") for k in range(400)], "doc_id long, text string, source string")
    rows = packing.pack_documents(df).groupBy("sequence_id").agg(F.sum(F.when(F.col("source") == "b", F.col("length")).otherwise(0)).alias("b"), F.sum("length").alias("n")).collect()
    full = [r for r in rows if r.n == 2048]
    assert len(full) > 50 and all(abs(r.b / r.n - 0.25) < 0.15 for r in full[:-1])


def test_conversations_survive_the_tree(spark):
    hostile = "\\### user: </turn>\n ### #\\#"
    talks = {k: [("system", "be kind"), ("user", hostile if k % 2 else "hi"), ("assistant", f"{hostile} {k % 5}"), ("assistant", "")] for k in range(60)}
    talks[99] = [("odd: role", ""), (None, None)]
    rows = [(c, t, r, x) for c, talk in talks.items() for t, (r, x) in enumerate(talk)]
    trees = conversations.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert trees.agg(F.sum(F.size("nodes"))).first()[0] < len(rows) / 2
    for seq in trees.collect():
        for node in seq.nodes:
            above = sum(a.end - a.start for a in node.attends)
            assert seq.position_ids[node.start : node.end] == list(range(above, above + node.end - node.start))
    got = {r.conv_id: r for r in conversations.conversation_digests(trees).collect()}
    assert set(got) == set(talks)
    for c, talk in talks.items():
        whole = "".join(f"{r or ''}\n{x or ''}\n" for r, x in talk)
        loss = "".join(x for r, x in talk if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_near_duplicates_equal_brute_force(spark):
    texts = [*ODD, "", "A  b c", "a b C"]
    for base in range(6):
        word = prose(base, 120).split()
        for edit in range(12):
            changed = list(word)
            for k in range(edit // 2):
                changed[k * 17] = f"new{base}{edit}{k}"
            texts.append(" ".join(changed))

    def grams(text):
        word = text.encode().lower().split()
        n = min(5, max(1, len(word)))
        return {tuple(word[k : k + n]) for k in range(max(1, len(word) - n + 1))}

    sets = [None if t is None else grams(t) for t in texts]
    links = {k: [j for j, b in enumerate(sets) if j != k and a is not None and b is not None and len(a & b) >= 0.8 * len(a | b)] for k, a in enumerate(sets)}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert {k: r.links for k, r in got.items()} == {k: len(v) for k, v in links.items()}
    assert all(got[k].class_id == got[j].class_id for k, v in links.items() for j in v)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    base = prose(1, 300)
    got = near_duplicates.near_duplicates(documents(spark, [f"{base} end{k}" for k in range(45)])).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 44)}


def test_components_follow_long_paths(spark):
    edges = [(k, k + 1) for k in range(40) if k != 20] + [(100, 7), (100, 100)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 if k <= 20 or k == 100 else 21 for k in [*range(41), 100]}


def test_line_dedup_removes_later_passages_only(spark):
    passage = [prose(90, 30), prose(91, 30), prose(92, 5)]
    texts = ["\n".join([f"own {k}", *passage, f"end {k}"]) for k in range(5)] + ["short\nlines", "short\nlines", prose(93, 60), "x\n" + prose(93, 60), None, ""]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[7].text == texts[7]
    assert all(got[k].text == f"own {k}\nend {k}" and got[k].removed_lines == 3 for k in range(1, 5))
    assert [got[k].text for k in (5, 6, 8, 9, 10)] == ["short\nlines", "short\nlines", "x", None, ""]


def test_leaks_are_found_exact_and_edited(spark):
    items = [prose(200 + k, 30, "t") for k in range(20)]
    edited = items[3].split()
    edited[4:6], edited[12], edited[20:20] = ["other"], "changed", ["more", "words"]
    texts = [f"{prose(1, 200)} {items[0]} {prose(2, 50)}", " ".join(edited), prose(3, 500), items[5][: len(items[5]) // 4], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 3)}
    assert got[0, 0].score == 1 and (got[0, 0].first_word, got[0, 0].end_word) == (200, 230)


@pytest.mark.parametrize("every", [4, 5])
def test_leaks_are_found_with_many_words_changed(spark, monkeypatch, every):
    monkeypatch.setattr(decontamination, "RARE", 3)
    items = [prose(300 + k, 16 + k, "t") for k in range(20)]
    edited = [" ".join(f"x{k}" if k % every == every - 1 else w for k, w in enumerate(item.split())) for item in items]
    # Many exact copies of the first item must not hide its edited one.
    texts = [*(f"{prose(k, 40)} {t} {prose(50 + k, 40)}" for k, t in enumerate(edited)), *[f"so {items[0]} it is"] * 9]
    got = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(k, k) for k in range(20)} | {(k, 0) for k in range(20, 29)}


def test_quality_counts_equal_plain_python(spark):
    texts = [*ODD, "a b c a b c a b", "x\nx\n \n \nx y", "# 5% & <b>|", "k k k k k", *(prose(k, 80) for k in range(30))]
    got = {r.doc_id: r for r in quality_rules.adaptive_quality(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        word = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(word[i : i + 3]) for i in range(len(word) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        want = (len(word), sum(map(len, word)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == want, repr(text)
        assert got[k].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(got[k].kept for k in range(len(texts) - 30, len(texts)))


def test_quality_thresholds_follow_the_texts(spark):
    # Every fourth word of the last text but one is a symbol; the last one has a single symbol.
    clean = [prose(k, 80) for k in range(60)]
    texts = [*clean, " ".join("#" if k % 4 == 0 else w for k, w in enumerate(prose(99, 80).split())), f"{prose(98, 80)} & so on"]
    got = {r.doc_id: r.kept for r in quality_rules.adaptive_quality(documents(spark, texts)).collect()}
    assert [k for k, kept in got.items() if not kept] == [60]


def test_models_on_held_out_rows(spark, small_dir, data_root):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("held", F.col("doc_id") % 3 == 0)
    model = language.fit_language_model(docs.where("NOT held"))
    got = language.predict_language(docs.where("held AND length(text) > 100").select("doc_id", "text", "lang"), model)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.predict_language(documents(spark, [None, "", "12 34"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    judge = quality_classifier.fit_quality_model(docs.where("NOT held").join(labels, "doc_id"))
    scored = quality_classifier.score_documents(docs.where("held"), judge).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    assert quality_classifier.score_documents(documents(spark, ODD), judge).where("score BETWEEN 0 AND 1").count() == len(ODD)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held", F.col("doc_id") % 3 == 0)
    lm = class_model.score_texts(docs, ~F.col("held")).join(docs.select("doc_id", "held"), "doc_id").where("held")
    assert lm.agg(F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()[0] > 0.9


def test_copies_of_a_labelled_text_are_sampled(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "QuadraticDiscriminant", lambda x, y: y)
    for copied in (prose(k, 30) for k in range(3)):
        docs = documents(spark, [copied if k % 2 else prose(k, 30) for k in range(1200)]).withColumn("quality", (F.col("doc_id") % 2).cast("int"))
        y = quality_classifier.fit_quality_model(docs, texts=400)
        assert 130 < y.sum() < 270 and 130 < len(y) - y.sum() < 270


def test_every_word_that_recurs_gets_its_own_class(spark):
    # Two kinds of words take turns; their endings don't tell them apart, and most are not among the most frequent.
    rng = random.Random(5)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.randrange(1000)}xyz" for k in range(200)) for _ in range(400)]
    got = class_model.score_texts(documents(spark, texts), F.col("doc_id") < 360).where("doc_id >= 360")
    # Knowing the kind of the next word halves the choice: log10(2) a word.
    assert got.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0] > 0.25


def test_base_score_equals_word_frequencies(spark):
    texts = ["a b a", "B c", None, "z a", ""]
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    known = [w for t in tokens[:3] for w in t]
    got = {r.doc_id: r for r in class_model.score_texts(documents(spark, texts), F.col("doc_id") < 3).collect()}
    for k, t in enumerate(tokens):
        want = sum(np.log10((known.count(w) + 0.1) / (len(known) + 0.1 * (len(set(known)) + 1))) for w in t)
        assert got[k].base_score == pytest.approx(want) and got[k].n_tokens == len(t) and got[k].n_known == sum(w in known for w in t)


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<b>b</b> c<p>d<br>e", "ab c d e"),
    ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p>Some text.</p></article><div class='comments'><p>Nice, nice, nice!</p></div>", "T Some text."),
    ("<div id=main><p>First words of it.</p><p>More words of it.</p></div><aside>ad</aside><script>var a='</p>'</script><footer>f</footer>", "First words of it. More words of it."),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_main_text_keeps_all_sections():
    parts = [[prose(10 * k + i, 70) for i in range(10)] for k in range(3)]
    first, second, third = ("".join(f"<p>{p}</p>" for p in part) for part in parts)
    links = "<ul>" + "<li><a href=x>Some other page</a></li>" * 9 + "</ul>"
    page = f"<body>{links}<div>{first}</div><h2>Part two</h2><div>{second}</div><div>{links}<div>{third}</div></div>{links}</body>"
    assert html_text.main_text(page) == " ".join([*parts[0], "Part two", *parts[1], *parts[2]])


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "post comments-open", "social-policy", "content sidebar", "related"])
@pytest.mark.parametrize("tag", ["article", "main", "section"])
def test_main_text_survives_its_wrappers_name(name, tag):
    text = prose(1, 80)
    around = "<div class='site-footer'><p>All rights reserved</p></div><div id=comments class='comment-list'><p>So true</p></div>"
    assert html_text.main_text(f"<div class='{name}'><{tag}><p>{text}</p><p>{text}</p></{tag}></div>{around}") == f"{text} {text}"


def test_main_text_leaves_long_comments_out():
    page = "<div><p>A short text of its own.</p></div><div class=comments><p>A reply that is longer than the text.</p></div>"
    assert html_text.main_text(page) == "A short text of its own."


def test_empty_tables(spark):
    docs, none = documents(spark, ["a"]).limit(0), spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for df in (packing.pack_documents(docs), near_duplicates.near_duplicates(docs), line_dedup.dedup_lines(docs), decontamination.find_leaks(docs, none),
               quality_rules.adaptive_quality(docs), class_model.score_texts(docs, F.lit(True)), conversations.prefix_trees(turns),
               language.predict_language(docs, language.fit_language_model(docs)),
               quality_classifier.score_documents(docs, quality_classifier.fit_quality_model(docs.withColumn("quality", F.lit(1))))):
        assert df.count() == 0
    assert decontamination.find_leaks(documents(spark, ["a b c d"]), none).count() == 0


@pytest.mark.parametrize("shares", [{"a": 1.0}, {"a": 0.2, "b": 0.6}, {"a": 0.5, "b": 0.1}, {"none": 0.9}])
def test_given_shares_hold_while_sources_last_and_leave_no_gaps(spark, shares):
    rows = [(k, prose(k, 300), "aabbbbcd"[k % 8]) for k in range(800)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), shares, block_tokens=100_000)
    pieces = sorted(packed.select("sequence_id", "offset", "source", "length").collect())
    tokens, sequences = sum(r.length for r in pieces), len({r.sequence_id for r in pieces})
    assert tokens >= 0.95 * 2048 * sequences and {r.source for r in pieces} == set("abcd")
    early = pieces[: next(i for i, _ in enumerate(pieces) if sum(r.length for r in pieces[:i]) > 0.25 * tokens)]
    for source in {"a", "b"} & set(shares):
        assert abs(sum(r.length for r in early if r.source == source) / sum(r.length for r in early) - shares[source]) < 0.05
