import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from enumera.operators.windows import ordered_lag
from tests.plan_metrics import shuffled_rows


def test_chunked_lag_equals_plain_lag_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        day = rnd.choice([None] + list(range(20)))
        rows.append((key, day if day is not None else 2 ** 31, i, float(rnd.randint(-50, 50))))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, day long, id long, v double").repartition(7)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("day", "id")))
    # No key stays whole, only the hot one is cut, every key stays whole.
    for width, whole in itertools.product((1, 5, 1 << 20), (0, 500, 4096)):
        got = ordered_lag(df, "key", "day", "id", "v", "prev", bucket_width=width, whole_key_rows=whole)
        diff = got.select("id", "prev").exceptAll(want.select("id", "prev"))
        assert diff.count() == 0
        assert got.count() == df.count()


def test_lag_does_not_depend_on_partitioning(spark):
    rows = [("a", d, i, float(i * i % 17)) for i, d in enumerate([3, 1, 2, 2, 5, 1, 4])]
    df = spark.createDataFrame(rows, "key string, day long, id long, v double")
    for whole in (0, 4096):
        one, many = (ordered_lag(d, "key", "day", "id", "v", "prev", bucket_width=2, whole_key_rows=whole)
                     .orderBy("id").collect() for d in (df.coalesce(1), df.repartition(5)))
        assert one == many


def test_rows_without_a_key_follow_each_other_only_within_a_day(spark):
    rows = [(None, 1, 0, 5.0), (None, 1, 1, 6.0), (None, 2, 2, 7.0), ("a", 1, 3, 8.0), ("a", 2, 4, 9.0)]
    df = spark.createDataFrame(rows, "key string, day long, id long, v double")
    for whole in (0, 4096):
        got = ordered_lag(df, "key", "day", "id", "v", "prev", whole_key_rows=whole)
        assert {r.id: r.prev for r in got.collect()} == {0: None, 1: 5.0, 2: None, 3: None, 4: 8.0}


def test_repeated_rows_follow_each_other(spark):
    rows = [("a", 1, 0, 5.0), ("a", 2, 1, 6.0), ("a", 3, 2, 7.0)] * 2
    df = spark.createDataFrame(rows, "key string, day long, id long, v double")
    for whole in (0, 4096):
        got = ordered_lag(df, "key", "day", "id", "v", "prev", whole_key_rows=whole).collect()
        assert sorted((r.id, r.prev or 0.0) for r in got) == [(0, 0.0), (0, 5.0), (1, 5.0), (1, 6.0), (2, 6.0), (2, 7.0)]


def test_no_rows_give_no_rows(spark):
    df = spark.createDataFrame([], "key string, day long, id long, v double")
    got = ordered_lag(df, "key", "day", "id", "v", "prev")
    assert got.columns == ["key", "day", "id", "v", "prev"] and got.collect() == []


def test_keys_with_few_rows_a_day_are_shuffled_once(spark):
    # 500 keys with one row on each of 20 days: a summary per key and day would be as long as the table.
    df = spark.range(10_000, numPartitions=2).selectExpr(
        "cast(id % 500 as string) AS key", "id div 500 AS day", "id", "cast(id % 7 AS double) AS v")
    got = ordered_lag(df, "key", "day", "id", "v", "prev")
    got.collect()
    assert shuffled_rows(got) <= 10_000 + 2 * 500  # the rows, and one count per key and task
