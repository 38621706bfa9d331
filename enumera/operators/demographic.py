"""Demographic reports over the feature table.

Migration, dependency, workload and stress indicators per pincode, district
and state.  Each is a partial-then-final aggregate (so a hot key is combined
map-side before the shuffle) followed, for the rankings, by a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enumera.functions.numbers import EPS, ratio_or_inf
from enumera.functions.text import pincode_order
from enumera.operators.features import ADULT, CHILD, migration_shock
from enumera.operators.ranking import top_n

DISTRICT = ["state", "district"]


def _asc(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _desc(c):
    return F.col(c).desc_nulls_last()


def _geo(df: DataFrame, keys) -> DataFrame:
    return df.dropna(subset=list(keys))


def pincode_features(df: DataFrame) -> DataFrame:
    """Band sums per pincode and ``sum(child) / (sum(adult) + 1e-9)``."""
    agg = _geo(df, ["pincode"]).groupBy("pincode").agg(
        F.coalesce(F.sum(CHILD), F.lit(0.0)).alias(CHILD),
        F.coalesce(F.sum(ADULT), F.lit(0.0)).alias(ADULT))
    return agg.withColumn("dependency_ratio", F.col(CHILD) / (F.col(ADULT) + F.lit(EPS)))


def migration_index(df: DataFrame) -> DataFrame:
    """Mean ``adult_change`` per pincode."""
    return (_geo(df, ["pincode"]).groupBy("pincode")
            .agg(F.avg("adult_change").alias("avg_monthly_adult_change")))


def top_migration_pincodes(df: DataFrame, n: int = 20) -> DataFrame:
    """Pincodes with the highest mean adult change."""
    return top_n(migration_index(df), [_desc("avg_monthly_adult_change"), *pincode_order()], n)


def classify_migration(c):
    """Migration class of a mean change; null falls in the lowest."""
    change = F.col(c) if isinstance(c, str) else c
    return (F.when(change > 10, "High In-Migration")
             .when(change > 2, "Moderate In-Migration")
             .when(change >= -2, "Stable")
             .when(change >= -10, "Moderate Out-Migration")
             .otherwise("High Out-Migration"))


def district_migration(df: DataFrame) -> DataFrame:
    """Mean adult change per (state, district) and its migration class."""
    agg = _geo(df, DISTRICT).groupBy(*DISTRICT).agg(F.avg("adult_change").alias("avg_monthly_adult_change"))
    return agg.withColumn("migration_category", classify_migration("avg_monthly_adult_change"))


def top_in_migration(df: DataFrame, n: int = 15) -> DataFrame:
    dm = district_migration(df).drop("migration_category")
    return top_n(dm, [_desc("avg_monthly_adult_change"), *_asc(*DISTRICT)], n)


def top_out_migration(df: DataFrame, n: int = 15) -> DataFrame:
    dm = district_migration(df).drop("migration_category")
    return top_n(dm, [F.col("avg_monthly_adult_change").asc_nulls_last(), *_asc(*DISTRICT)], n)


def migration_category_counts(df: DataFrame) -> DataFrame:
    """Districts per migration class; empty classes are absent."""
    return (district_migration(df).groupBy("migration_category")
            .agg(F.count(F.lit(1)).alias("districts")))


def state_migration(df: DataFrame) -> DataFrame:
    """Mean adult change over each state's rows."""
    return _geo(df, ["state"]).groupBy("state").agg(F.avg("adult_change").alias("avg_monthly_adult_change"))


def _event_order():
    return [*pincode_order(), F.col("date").asc_nulls_last(), F.col("row_id").asc()]


def shock_events(df: DataFrame, threshold: float = -500.0, n: int = 10,
                 bucket_width: int = 1 << 20) -> DataFrame:
    """Rows whose change of adult_change falls below ``threshold``.

    ``df`` may lack state and district; :func:`with_places` adds them.
    """
    names = [c for c in DISTRICT if c in df.columns]
    shocked = migration_shock(df.select("row_id", "date", *names, "pincode", ADULT, "adult_change"),
                              bucket_width=bucket_width)
    hits = shocked.filter(F.col("shock") < F.lit(float(threshold)))
    return hits.orderBy(*_event_order()).limit(n)


def with_places(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Add state and district of the clean row that each event came from.

    If an id comes more than once, each event takes another row that is like it.
    """
    values = F.struct("date", "pincode", ADULT)
    number = F.row_number().over(Window.partitionBy("row_id", "_event").orderBy("shock"))
    numbered = events.withColumn("_event", values).withColumn("_number", number)
    rows = rows.select("row_id", *DISTRICT, values.alias("_row"))
    alike_first = F.col("_row").eqNullSafe(F.col("_event")).desc()
    choice = F.row_number().over(Window.partitionBy("row_id", "_event", "_number").orderBy(alike_first, *DISTRICT))
    placed = rows.join(numbered, "row_id").withColumn("_choice", choice).filter("_choice = _number")
    return placed.orderBy(*_event_order()).select(
        "row_id", "date", "state", "district", "pincode", ADULT, "adult_change", "shock")


def state_dependency(df: DataFrame, n: int = 10) -> DataFrame:
    """``sum(child) / sum(adult)`` per state without eps; highest n."""
    agg = _geo(df, ["state"]).groupBy("state").agg(F.sum(CHILD).alias("_c"), F.sum(ADULT).alias("_a"))
    ratio = agg.select("state", ratio_or_inf("_c", "_a").alias("dependency_ratio"))
    return top_n(ratio, [_desc("dependency_ratio"), *_asc("state")], n)


def district_profile(df: DataFrame) -> DataFrame:
    """Per-district means of the row values adult_change, child_share, dependency_ratio."""
    return _geo(df, DISTRICT).groupBy(*DISTRICT).agg(
        F.avg("adult_change").alias("adult_change"),
        F.avg("child_share").alias("child_share"),
        F.avg("dependency_ratio").alias("dependency_ratio"))


def vulnerable_districts(df: DataFrame, n: int = 15) -> DataFrame:
    prof = district_profile(df).filter((F.col("adult_change") < -10) & (F.col("child_share") > 0.2))
    return top_n(prof, [F.col("adult_change").asc_nulls_last(), *_asc(*DISTRICT)], n)


STRESS_WEIGHTS = {"adult_change": -0.5, "dependency_ratio": 0.3, "child_share": 0.2}


def stress_index(df: DataFrame, n: int = 15, weights=STRESS_WEIGHTS) -> DataFrame:
    prof = district_profile(df)
    score = (F.col("adult_change") * weights["adult_change"]
             + F.col("dependency_ratio") * weights["dependency_ratio"]
             + F.col("child_share") * weights["child_share"])
    scored = prof.select(*DISTRICT, score.alias("stress_index"))
    return top_n(scored, [_desc("stress_index"), *_asc(*DISTRICT)], n)


def _sum_by(df, keys, col, name):
    return _geo(df, keys).groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0.0)).alias(name))


def state_child_workload(df: DataFrame, n: int = 10, name: str = "children") -> DataFrame:
    return top_n(_sum_by(df, ["state"], CHILD, name), [_desc(name), *_asc("state")], n)


def low_child_activity(df: DataFrame, n: int = 15) -> DataFrame:
    agg = _sum_by(df, DISTRICT, CHILD, "children")
    return top_n(agg, [F.col("children").asc_nulls_last(), *_asc(*DISTRICT)], n)


def district_dependency(df: DataFrame, n: int = 10) -> DataFrame:
    """Ratio of summed children to summed adults (+1e-9) per district."""
    agg = _geo(df, DISTRICT).groupBy(*DISTRICT).agg(
        F.coalesce(F.sum(CHILD), F.lit(0.0)).alias("children"),
        F.coalesce(F.sum(ADULT), F.lit(0.0)).alias("adults"))
    agg = agg.withColumn("dependency_ratio", F.col("children") / (F.col("adults") + F.lit(EPS)))
    return top_n(agg, [_desc("dependency_ratio"), *_asc(*DISTRICT)], n)


def service_access(df: DataFrame, n: int = 10) -> DataFrame:
    agg = _geo(df, DISTRICT).groupBy(*DISTRICT).agg(F.avg("total_population_proxy").alias("avg_monthly_activity"))
    return top_n(agg, [F.col("avg_monthly_activity").asc_nulls_last(), *_asc(*DISTRICT)], n)


def urban_pressure(df: DataFrame, n: int = 10) -> DataFrame:
    agg = _geo(df, DISTRICT).groupBy(*DISTRICT).agg(
        F.avg("adult_change").alias("adult_inflow"),
        F.avg("total_population_proxy").alias("activity"))
    return top_n(agg, [_desc("adult_inflow"), *_asc(*DISTRICT)], n)


def welfare_targets(df: DataFrame, n: int = 10) -> DataFrame:
    """Districts with child share > 0.25 and adult change < -5, first n in key order."""
    prof = district_profile(df).filter((F.col("child_share") > 0.25) & (F.col("adult_change") < -5))
    return prof.orderBy(*_asc(*DISTRICT)).limit(n)


def state_workforce(df: DataFrame, n: int = 10) -> DataFrame:
    return top_n(_sum_by(df, ["state"], ADULT, "adult_activity"), [_desc("adult_activity"), *_asc("state")], n)


def low_adult_activity(df: DataFrame, n: int = 10) -> DataFrame:
    agg = _sum_by(df, DISTRICT, ADULT, "adult_activity")
    return top_n(agg, [F.col("adult_activity").asc_nulls_last(), *_asc(*DISTRICT)], n)


INEQUALITY_WEIGHTS = {"dependency": 0.4, "outflow": -0.4, "child_share": 0.2}


def inequality_index(df: DataFrame, n: int = 10, weights=INEQUALITY_WEIGHTS) -> DataFrame:
    agg = _geo(df, DISTRICT).groupBy(*DISTRICT).agg(
        F.avg("dependency_ratio").alias("dependency"),
        F.avg("adult_change").alias("outflow"),
        F.avg("child_share").alias("child_share"))
    score = (F.col("dependency") * weights["dependency"] + F.col("outflow") * weights["outflow"]
             + F.col("child_share") * weights["child_share"])
    return top_n(agg.withColumn("inequality_index", score), [_desc("inequality_index"), *_asc(*DISTRICT)], n)


def growth_candidates(df: DataFrame, threshold: float = 15.0, n: int = 10) -> DataFrame:
    dm = district_migration(df).drop("migration_category")
    hits = dm.filter(F.col("avg_monthly_adult_change") > F.lit(float(threshold)))
    return top_n(hits, [_desc("avg_monthly_adult_change"), *_asc(*DISTRICT)], n)


def national_activity(df: DataFrame) -> DataFrame:
    """Sum of total_population_proxy per date (undated rows left out)."""
    return (df.filter(F.col("date").isNotNull()).groupBy("date")
            .agg(F.coalesce(F.sum("total_population_proxy"), F.lit(0.0)).alias("total_population_proxy")))


def pincode_geography(df: DataFrame) -> DataFrame:
    """Distinct (pincode, state, district) as the names stand."""
    return df.select("pincode", "state", "district").distinct()
