"""Isolation-forest anomaly flags on one feature (Liu, Ting and Zhou, 2008).

Each of the ``n_trees`` trees is grown on ``psi = min(max_samples, n)``
points drawn without replacement, to depth ``ceil(log2(psi))``; a point's
score is ``2 ** (-mean path length / c(psi))`` and the points above the
``1 - contamination`` quantile of scores are flagged.

As a Spark job:

1. Sampling is by hash: a point joins tree ``t`` when a uniform hash of
   (seed, t, key) falls below a cut a little above ``psi / n``, and each tree
   keeps its ``psi`` smallest hashes.  Only about ``1.5 * psi`` candidate rows
   per tree are ever produced, however many points there are, and the draw
   does not depend on partitioning.
2. Trees are grown in parallel, the trees partitioned by number and each
   task growing its share in one pandas pass.  With one feature a tree is a
   list of intervals with a path length each.
3. The forest (at most ``n_trees * 2 ** depth`` intervals, a bound fixed by
   the parameters) is broadcast and points are scored by a vectorised pandas
   UDF.
4. The cut is an exact ``percentile`` of the scores, a scalar subquery.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from enumera.operators.grouped import map_sorted_groups
from enumera.operators.profile import exact_quantiles
from enumera.session import materialize, ship_by_value

ship_by_value(__name__)

EULER_GAMMA = 0.5772156649015329


def average_path_length(n: float) -> float:
    """c(n): mean unsuccessful-search path length of a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(values: np.ndarray, max_depth: int, rng: np.random.Generator) -> list[tuple[float, float]]:
    """Random splits of 1-D ``values``: a list of (upper bound, path length) leaves.

    Leaves cover (previous upper, upper]; the last upper bound is +inf.
    """
    leaves: list[tuple[float, float, float]] = []  # (lower, upper, path)

    def split(vals: np.ndarray, lower: float, upper: float, depth: int) -> None:
        lo, hi = (float(vals.min()), float(vals.max())) if len(vals) else (0.0, 0.0)
        if depth >= max_depth or len(vals) < 2 or lo == hi:
            leaves.append((lower, upper, depth + average_path_length(len(vals))))
            return
        thr = float(rng.uniform(lo, hi))
        if thr >= hi:
            thr = lo
        split(vals[vals <= thr], lower, thr, depth + 1)
        split(vals[vals > thr], thr, upper, depth + 1)

    split(np.asarray(values, dtype=float), -math.inf, math.inf, 0)
    leaves.sort(key=lambda leaf: leaf[1])
    return [(u, p) for _, u, p in leaves]


def _uniform_hash(seed: int, tree, key) -> F.Column:
    """A uniform value in [0, 1) from (seed, tree, key)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree, key), 11).cast("double") / float(1 << 53)


def detect_anomalies(features: DataFrame, key: str = "pincode", value: str = "dependency_ratio",
                     contamination: float = 0.001, n_trees: int = 300, max_samples: int = 256,
                     seed: int = 42) -> DataFrame:
    """Rows of ``features`` whose ``value`` isolates unusually fast, flagged -1."""
    spark = features.sparkSession
    points = materialize(features.filter(F.col(value).isNotNull()), "anomaly-points")
    n = points.count()
    if n == 0:
        return points.withColumn("anomaly_flag", F.lit(-1).cast("int")).limit(0)
    psi = min(max_samples, n)
    depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    keep = min(1.0, (1.5 * psi + 6.0 * math.sqrt(psi) + 16.0) / n)

    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda t: _uniform_hash(seed, t, F.col(key)) < F.lit(keep))
    cand = (points.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_x"),
                          F.explode(trees).alias("tree"))
            .withColumn("_h", _uniform_hash(seed, F.col("tree"), F.col("_key"))))
    per_tree = Window.partitionBy("tree").orderBy("_h", "_key")
    sample = cand.withColumn("_rn", F.row_number().over(per_tree)).filter(F.col("_rn") <= psi)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        leaves = grow_tree(pdf["_x"].to_numpy(), depth, rng)
        return pd.DataFrame({"tree": tree, "leaf": np.arange(len(leaves)),
                             "upper": [u for u, _ in leaves], "path": [p for _, p in leaves]})

    parts = max(int(spark.sparkContext.defaultParallelism) * 2, 1)
    forest_df = map_sorted_groups(sample.select("tree", "_x"), ["tree"], fit,
                                  "tree int, leaf int, upper double, path double", parts)
    forest = forest_df.orderBy("tree", "leaf").collect()
    uppers: dict[int, list[float]] = {}
    paths: dict[int, list[float]] = {}
    for r in forest:
        uppers.setdefault(r["tree"], []).append(r["upper"])
        paths.setdefault(r["tree"], []).append(r["path"])
    shipped = spark.sparkContext.broadcast(
        [(np.asarray(uppers[t]), np.asarray(paths[t])) for t in sorted(uppers)])
    norm = average_path_length(psi) or 1.0

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        vals = x.to_numpy(dtype=float)
        total = np.zeros(len(vals))
        for ups, ps in shipped.value:
            idx = np.minimum(np.searchsorted(ups, vals, side="left"), len(ps) - 1)
            total += ps[idx]
        mean = total / max(len(shipped.value), 1)
        return pd.Series(np.power(2.0, -mean / norm))

    scored = materialize(points.withColumn("_score", score(F.col(value).cast("double"))), "anomaly-scores")
    cut = exact_quantiles(scored.withColumn("_all", F.lit(0)), "_all", "_score", [1.0 - contamination]).select("q0").scalar()
    flagged = scored.filter(F.col("_score") > cut)
    return flagged.drop("_score").withColumn("anomaly_flag", F.lit(-1).cast("int"))


def anomaly_locations(anomalies: DataFrame, geography: DataFrame) -> DataFrame:
    """Anomalous pincodes with every (state, district) spelling they appear under."""
    return (anomalies.select("pincode", "dependency_ratio", "anomaly_flag")
            .join(geography, "pincode", "left")
            .select("pincode", "dependency_ratio", "anomaly_flag", "state", "district"))


def anomaly_district_counts(locations: DataFrame, n: int = 10) -> DataFrame:
    from enumera.operators.ranking import top_n
    agg = (locations.dropna(subset=["state", "district"]).groupBy("state", "district")
           .agg(F.count(F.lit(1)).alias("anomalies")))
    return top_n(agg, [F.col("anomalies").desc(), F.col("state").asc(), F.col("district").asc()], n)
