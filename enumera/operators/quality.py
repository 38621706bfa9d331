"""Delivery quality of the exports: re-sent copies and late rows per shard.

Both are computed without a window over a content group or over the whole
delivery order, so neither a hot group nor the table's length ever lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resent_copies(df: DataFrame, content_cols: list[str], table_name: str) -> DataFrame:
    """Per shard: rows, and rows whose content repeats an earlier row.

    A row is a copy when a row with a smaller ``row_id`` has equal values in
    every ``content_cols`` column (nulls equal).  The first row of each
    content group is found by ``min_by`` (partial aggregation, so a huge
    group costs one row per task), and copies per shard are the shard's rows
    minus its first rows.
    """
    firsts = (df.groupBy(*content_cols).agg(F.min_by("source_file", "row_id").alias("source_file"))
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("_firsts")))
    rows = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(firsts, "source_file", "left")
    return out.select(F.lit(table_name).alias("table_name"), "source_file", "rows",
                      (F.col("rows") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("resent_copies"))


def days_behind_delivery(df: DataFrame, day: Column, bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``days_late``: how far the row's day lies behind the latest day
    delivered before it (in ``row_id`` order); 0 when not behind, null
    without a day.

    The running maximum is split: a prefix maximum over ``row_id`` buckets
    (one summary row per bucket) and a running maximum inside each bucket.
    """
    rows = df.withColumns({"_day": day, "_bucket": F.floor(F.col("row_id") / F.lit(bucket_rows))})
    inside = Window.partitionBy("_bucket").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before_in_bucket", F.max("_day").over(inside))
    buckets = rows.groupBy("_bucket").agg(F.max("_day").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    joined = rows.join(buckets, "_bucket", "left")
    prior = F.greatest(F.col("_before_in_bucket"), F.col("_before_bucket"))
    late = F.when(F.col("_day").isNotNull(),
                  F.greatest(F.coalesce(prior - F.col("_day"), F.lit(0)), F.lit(0)))
    return joined.withColumn("days_late", late.cast("int")).drop("_day", "_bucket", "_before_in_bucket", "_before_bucket")


def late_arrival_profile(df: DataFrame, day: Column, table_name: str, late_after_days: int = 7) -> DataFrame:
    """Per shard: rows, rows more than ``late_after_days`` behind, and the worst delay."""
    marked = days_behind_delivery(df.select("row_id", "source_file", "date"), day)
    return marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_late") > late_after_days).alias("late_rows"),
        F.max("days_late").alias("max_days_late")).select(F.lit(table_name).alias("table_name"), "*")
