"""Repeated passages of lines against a brute-force search.

All texts in this file are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from enumera.llm.line_dedup import dedup_lines

LEAST = 6


def expected(rows: list[tuple[int, str]]) -> list[str]:
    """Drop every line in a run with enough words that stands, as a whole, earlier in the list or text."""
    texts = [text.split("\n") for _, text in rows]
    out = []
    for at, lines in enumerate(texts):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                earlier = ((d, s) for d in range(at + 1) for s in range(len(texts[d])) if (d, s) < (at, start))
                if sum(len(x.split()) for x in run) >= LEAST and any(texts[d][s : s + len(run)] == run for d, s in earlier):
                    gone |= set(range(start, end))
        out.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def test_random_texts_equal_brute_force(spark):
    rng = random.Random(3)
    lines = ["", "one", "two words", "now three words", "here are four words", "a line of just six words", " ", "é ß"]
    rows = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 12)))) for k in range(60)]
    got = dict(dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), LEAST).select("doc_id", "text").collect())
    assert [got[k] for k, _ in rows] == expected(rows)


def test_a_passage_must_stand_in_one_document(spark):
    a, b, c = "first of three lines", "second of them", "third one here"
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}"), (4, f"{a}\n{b}\n{c}")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), 10).select("doc_id", "text").collect()
    assert dict(got) == dict(rows) | {4: ""}


def test_repeated_ids_and_odd_rows(spark):
    passage = "a passage of eight words over\ntwo lines"
    rows = [(1, f"x\n{passage}"), (1, f"{passage}\ny"), (2, passage), (2, passage), (None, passage), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc", F.lit("kept")).withColumn("version", F.lit("kept")).withColumn("removed_lines", F.lit(-1))
    got = dedup_lines(docs, LEAST).collect()
    texts = sorted(((r.doc_id, r.text) for r in got if r.doc_id not in (1, None)), key=str)
    assert texts == [(2, ""), (2, ""), (3, None), (4, "")]
    # One of the two texts under the first id holds the passage's first occurrence, the other one loses it.
    assert sorted(r.removed_lines for r in got if r.doc_id == 1) == [0, 2]
    assert [r.text for r in got if r.doc_id is None] == [passage]
    assert all(r.doc == r.version == "kept" for r in got)


def test_texts_are_shuffled_once(spark, tmp_path):
    rows = [(k, f"passage number {k % 5} of six words\nand a second line, {k}") for k in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    # A plan that doesn't change while it runs shows every shuffle.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = dedup_lines(spark.read.parquet(str(tmp_path / "docs")), LEAST)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert sum(r.removed_lines for r in result.collect()) == 35
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("REPARTITION_BY_COL") == plan.count("ReusedExchange [doc_id") + 1 == 2
