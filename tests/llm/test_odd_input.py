"""Ids beside null ids, very long white space and malformed pages.

All texts and pages in this file are made up for the tests.
"""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enumera.llm import class_model, conversations, html_text, language, packing, quality_classifier
from enumera.llm.tokens import Encoder, tokenizer_dir

BIG = (1 << 60) + 1  # a double can't hold it


def test_ids_stay_exact_beside_a_null_id(spark):
    rows = [(BIG, "good words here", "en"), (None, "other words", "en"), (3, "½ ²", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).withColumns(
        {"source": F.lit("s"), "score": F.lit("taken"), "lang_pred": F.lit("taken"), "quality": F.lit(1), "day": F.current_date()})
    talks = spark.createDataFrame([(BIG, 0, "user", "hi"), (None, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    judge = quality_classifier.fit_quality_model(docs)
    languages = language.predict_language(docs, language.fit_language_model(docs))
    assert {r.lang_pred for r in languages.where("doc_id = 3").collect()} == {"und"}
    for df in (packing.pack_documents(docs), languages, class_model.score_texts(docs, F.lit(True)), quality_classifier.score_documents(docs, judge),
               quality_classifier.keep_good_documents(docs, judge), html_text.extract_main_text(docs.withColumnRenamed("text", "html"))):
        assert {r.doc_id for r in df.select("doc_id").collect()} == {BIG, None, 3}
    assert {r.conv_id for r in conversations.conversation_digests(conversations.prefix_trees(talks).coalesce(1)).collect()} == {BIG, None}


@pytest.mark.parametrize("special", [True, False])
def test_long_white_space_gives_the_vocabularys_ids(special):
    reference = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    reference.encode_special_tokens = not special
    encoder = Encoder(tokenizer_dir(), special=special)
    gap = "\n" * 10_001
    for text in (" " * 5_000_000 + "a", f"a{gap}", f"{gap}<|endoftext|>{gap} b", f"a {gap}b\n{gap}\tc", (gap + "a") * 1200):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_and_conversations_take_long_white_space(spark):
    text = " " * 1_200_000 + "a"
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    # The last space and the letter are one token, and the end is one more.
    assert packing.pack_documents(docs).agg(F.sum("length")).first()[0] == len(text)
    talk = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id long, turn int, role string, text string")
    assert conversations.conversation_digests(conversations.prefix_trees(talk)).first().loss_chars == len(text)


@pytest.mark.parametrize("part", ["<a ", "<p x='", "<a b='>'", '<a b="', "<a b=\">x", "<", "<!", "< ", "<b><hr>", "<div></b>", "<li>", "<!-- "])
@pytest.mark.parametrize("end", ["", ">", "'>"])
def test_malformed_pages_take_linear_time(part, end):
    start = time.process_time()
    html_text.main_text(part * (300_000 // len(part)) + end)
    assert time.process_time() - start < 2


def test_pages_with_an_open_quote_keep_their_text():
    assert html_text.main_text("<p title='it>One <b class=x>two</b> 1 < 2</p><p>three</p>") == "One two 1 < 2 three"
