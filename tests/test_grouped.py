import pandas as pd
from pyspark.sql import functions as F

from enumera.operators.grouped import map_sorted_groups, split_runs


def test_split_runs_joins_runs_across_batches_and_keeps_null_keys():
    batches = [
        pd.DataFrame({"k": [None, None, "a"], "v": [1, 2, 3]}),
        pd.DataFrame({"k": ["a", "a"], "v": [4, 5]}),
        pd.DataFrame({"k": [], "v": []}),
        pd.DataFrame({"k": ["a", "b"], "v": [6, 7]}),
    ]
    runs = [(r["k"].iloc[0], list(r["v"])) for r in split_runs(iter(batches), ["k"])]
    assert runs == [(None, [1, 2]), ("a", [3, 4, 5, 6]), ("b", [7])]


def test_split_runs_on_two_keys():
    batches = [pd.DataFrame({"s": ["x", "x", "y"], "d": ["p", "q", "p"], "v": [1, 2, 3]}),
               pd.DataFrame({"s": ["y"], "d": ["p"], "v": [4]})]
    runs = [list(r["v"]) for r in split_runs(iter(batches), ["s", "d"])]
    assert runs == [[1], [2], [3, 4]]


def test_map_sorted_groups_matches_a_grouped_sum(spark):
    # Skewed keys: one key holds half the rows, and some keys are null.
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 37}", i) for i in range(450)] + [(None, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        def summarise(pdf):
            ordered = bool((pdf["v"].diff().dropna() > 0).all())
            return pd.DataFrame({"k": [pdf["k"].iloc[0]], "total": [int(pdf["v"].sum())],
                                 "n": [len(pdf)], "ordered": [ordered]})

        got = map_sorted_groups(df, ["k"], summarise, "k string, total long, n long, ordered boolean", 4,
                                order=["v"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {r["k"]: (r["total"], r["n"]) for r in df.groupBy("k").agg(F.sum("v").alias("total"),
                                                                      F.count("*").alias("n")).collect()}
    assert {r["k"]: (r["total"], r["n"]) for r in got} == want
    assert len(got) == len(want)
    assert all(r["ordered"] for r in got)


def test_split_runs_keeps_a_run_open_over_many_batches():
    batches = [pd.DataFrame({"k": ["a"] * 3, "v": [i, i, i]}) for i in range(5)]
    batches.append(pd.DataFrame({"k": ["a", None], "v": [9, 10]}))
    batches.append(pd.DataFrame({"k": [None], "v": [11]}))
    runs = [(r["k"].iloc[0], len(r), int(r["v"].sum())) for r in split_runs(iter(batches), ["k"])]
    assert runs == [("a", 16, 3 * sum(range(5)) + 9), (None, 2, 21)]


def test_map_sorted_groups_gathers_outputs_past_the_batch_size(spark):
    from enumera.operators.grouped import OUTPUT_ROWS

    df = spark.createDataFrame([(f"g{i}", i) for i in range(30)], "k string, v long")
    per_group = OUTPUT_ROWS // 4 + 1

    def expand(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]] * per_group, "i": range(per_group)})

    out = map_sorted_groups(df, ["k"], expand, "k string, i long", 2)
    counts = {r["k"]: r["n"] for r in out.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts == {f"g{i}": per_group for i in range(30)}
