"""Table profiles, summary statistics and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enumera.session import materialize


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, non-null count, row count.

    All counts come from one aggregate pass; the result is unpivoted.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(cols)])
    long = agg.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null")) for i, f in enumerate(df.schema.fields)
    ])).alias("x"))
    return long.select("x.column_name", "x.data_type", "x.non_null", F.col("__rows").alias("rows"))


def _long(df: DataFrame, cols) -> DataFrame:
    """(column_index, value) for every value of ``cols``."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column_index"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)
    ])).alias("x")).select("x.column_index", "x.value")


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(long: DataFrame, group: str, value: str, probs=QUARTILES, accuracy: int = 100_000) -> DataFrame:
    """Exact, linearly interpolated quantiles ``q0``, ``q1`` ... of ``value`` per ``group``.

    A sketch brackets each quantile within ``3 / accuracy`` of its rank.  Then
    only distinct values inside the brackets are counted one by one and put in
    order; all others are just counted, per gap between two brackets.  So a
    group of any size, or a value that most rows repeat, costs no sort.

    ``group`` must have few distinct values, such as the columns of a table.
    Null values are ignored, and a group without others has no row.
    """
    values = long.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    near = [min(1.0, max(0.0, p + side * 3 / accuracy)) for p in probs for side in (-1, 1)]
    brackets = values.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", near, accuracy).alias("near"))
    v, inside, gap = F.col("v"), F.lit(False), F.lit(0)
    for i in range(0, len(near), 2):
        inside = inside | v.between(F.col("near")[i], F.col("near")[i + 1])
        gap = gap + (v > F.col("near")[i + 1]).cast("int")
    runs = (values.join(F.broadcast(brackets), "g")
            .groupBy("g", "n", gap.alias("gap"), F.when(inside, v).alias("at"))
            .agg(F.count(F.lit(1)).alias("size"), F.min("v").alias("first"), F.max("v").alias("last")))
    earlier = Window.partitionBy("g").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))

    def at_rank(rank: Column) -> Column:
        """The value at a rank: every run knows its first and last one."""
        found = (F.when(rank == F.col("start"), F.col("first"))
                 .when((rank == F.col("start") + F.col("size") - 1) | (F.col("first") == F.col("last")), F.col("last"))
                 .otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")))
        return F.max(F.when((rank >= F.col("start")) & (rank < F.col("start") + F.col("size")), found))

    quantiles = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("n") - 1)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        quantiles.append((low + (place - F.floor(place)) * (high - low)).alias(f"q{i}"))
    return runs.groupBy("g", "n").agg(*quantiles).drop("n").withColumnRenamed("g", group)


def describe(df: DataFrame, cols, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact and linearly interpolated by default, through
    :func:`exact_quantiles`; with ``approx_accuracy`` they come from
    ``percentile_approx``, whose rank error is at most
    ``count / approx_accuracy`` and which needs one pass and no sort.
    """
    cols = list(cols)
    long = _long(df, cols)
    stats = [F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
             F.min("value").alias("min"), F.max("value").alias("max")]
    if approx_accuracy:
        probs = F.array(*[F.lit(p) for p in QUARTILES])
        agg = long.groupBy("column_index").agg(*stats, F.percentile_approx("value", probs, approx_accuracy).alias("_q"))
        agg = agg.select("*", *[F.col("_q")[i].alias(f"q{i}") for i in range(3)])
    else:
        long = _long(materialize(df.select(*cols), "describe-values"), cols)  # read three times, so computed once
        agg = long.groupBy("column_index").agg(*stats).join(exact_quantiles(long, "column_index", "value"),
                                                            "column_index", "left")
    names = F.array(*[F.lit(c) for c in cols])
    return agg.select(F.element_at(names, F.col("column_index") + 1).alias("column_name"),
                      "count", "mean", "stddev", "min", F.col("q0").alias("q25"),
                      F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def histogram(df: DataFrame, col: str, bins: int = 100, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width bins over [min, max] of the kept values; empty bins included.

    The edges are ``min + i * (max - min) / bins`` as in NumPy; a value at the
    maximum falls in the last bin, and a constant column is widened by 0.5 on
    each side.  The kept values are written once, since they are read twice: for
    the range (two numbers), then for a grouped count.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if lo is not None:
        values = values.filter(F.col("v") >= float(lo))
    if hi is not None:
        values = values.filter(F.col("v") <= float(hi))
    values = materialize(values, "histogram-values")
    lo_hi = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    if lo_hi is None or lo_hi["mn"] is None:
        return values.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    mn, mx = float(lo_hi["mn"]), float(lo_hi["mx"])
    if mn == mx:
        mn, mx = mn - 0.5, mx + 0.5
    first, last, step = F.lit(mn), F.lit(mx), F.lit((mx - mn) / bins)

    def edge(i):
        return F.when(i >= bins, last).otherwise(i * step + first)

    v = F.col("v")
    raw = F.floor((v - first) * F.lit(float(bins)) / (last - first)).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    idx = F.when(v < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((v >= edge(idx + 1)) & (idx != bins - 1), idx + 1).otherwise(idx)
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select(F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lower"),
                       edge(F.col("bin") + 1).alias("upper"))
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
