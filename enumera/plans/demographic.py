"""Demographic update queries: cleaning, features and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import cleaning, demographic as demo
from enumera.operators.features import (ADULT, CHILD, child_share, dependency_ratio, engineer_features,
                                        row_total)
from enumera.session import materialize
from enumera.sources.tables import DEMOGRAPHIC, read_table


def clean_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filtered demographic rows (see :mod:`enumera.operators.cleaning`)."""
    return cleaning.clean_demographic(read_table(spark, data_dir, DEMOGRAPHIC))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, removed per geography rule, and kept."""
    return cleaning.cleaning_audit(read_table(spark, data_dir, DEMOGRAPHIC))


def demographic_features(spark: SparkSession, data_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Clean rows plus dependency_ratio, adult_change, total_population_proxy, child_share."""
    return engineer_features(clean_demographic(spark, data_dir), bucket_width=bucket_width)


def demographic_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the row ratios and total but without adult_change.

    Reports that never read adult_change use this and skip its shuffle.
    """
    rows = clean_demographic(spark, data_dir)
    return (rows.transform(dependency_ratio)
                .transform(lambda d: row_total(d, [CHILD, ADULT], "total_population_proxy"))
                .transform(child_share))


def pincode_geography(spark, data_dir):
    return demo.pincode_geography(clean_demographic(spark, data_dir))


def migration_index(spark, data_dir):
    return demo.migration_index(demographic_features(spark, data_dir))


def top_migration_pincodes(spark, data_dir, n: int = 20):
    return demo.top_migration_pincodes(demographic_features(spark, data_dir), n)


def district_migration(spark, data_dir):
    return demo.district_migration(demographic_features(spark, data_dir))


def top_in_migration(spark, data_dir, n: int = 15):
    return demo.top_in_migration(demographic_features(spark, data_dir), n)


def top_out_migration(spark, data_dir, n: int = 15):
    return demo.top_out_migration(demographic_features(spark, data_dir), n)


def migration_category_counts(spark, data_dir):
    return demo.migration_category_counts(demographic_features(spark, data_dir))


def state_migration(spark, data_dir):
    return demo.state_migration(demographic_features(spark, data_dir))


def shock_events(spark, data_dir, threshold: float = -500.0, n: int = 10):
    # The second lag starts from the written result of the first, so the raw rows are cleaned and sorted once.
    # Place names would be half of what both lags shuffle, so they are read for the n events only.
    columns = ["row_id", "date", "pincode", ADULT, "adult_change"]
    changes = materialize(demographic_features(spark, data_dir).select(*columns), "adult-changes")
    events = materialize(demo.shock_events(changes, threshold, n), "shock-events")
    ids = [row.row_id for row in events.select("row_id").collect()]
    return demo.with_places(events, clean_demographic(spark, data_dir).filter(F.col("row_id").isin(ids)))


def state_dependency(spark, data_dir, n: int = 10):
    return demo.state_dependency(demographic_features(spark, data_dir), n)


def district_profile(spark, data_dir):
    return demo.district_profile(demographic_features(spark, data_dir))


def vulnerable_districts(spark, data_dir, n: int = 15):
    return demo.vulnerable_districts(demographic_features(spark, data_dir), n)


def stress_index(spark, data_dir, n: int = 15):
    return demo.stress_index(demographic_features(spark, data_dir), n)


def state_child_workload(spark, data_dir, n: int = 10):
    return demo.state_child_workload(demographic_ratios(spark, data_dir), n)


def low_child_activity(spark, data_dir, n: int = 15):
    return demo.low_child_activity(demographic_ratios(spark, data_dir), n)


def district_dependency(spark, data_dir, n: int = 10):
    return demo.district_dependency(demographic_ratios(spark, data_dir), n)


def service_access(spark, data_dir, n: int = 10):
    return demo.service_access(demographic_ratios(spark, data_dir), n)


def urban_pressure(spark, data_dir, n: int = 10):
    return demo.urban_pressure(demographic_features(spark, data_dir), n)


def welfare_targets(spark, data_dir, n: int = 10):
    return demo.welfare_targets(demographic_features(spark, data_dir), n)


def state_workforce(spark, data_dir, n: int = 10):
    return demo.state_workforce(demographic_ratios(spark, data_dir), n)


def low_adult_activity(spark, data_dir, n: int = 10):
    return demo.low_adult_activity(demographic_ratios(spark, data_dir), n)


def inequality_index(spark, data_dir, n: int = 10):
    return demo.inequality_index(demographic_features(spark, data_dir), n)


def growth_candidates(spark, data_dir, threshold: float = 15.0, n: int = 10):
    return demo.growth_candidates(demographic_features(spark, data_dir), threshold, n)


def national_activity(spark, data_dir):
    return demo.national_activity(demographic_ratios(spark, data_dir))


def pincode_features(spark, data_dir):
    return demo.pincode_features(demographic_ratios(spark, data_dir))


def detect_anomalies(spark, data_dir, contamination: float = 0.001, n_trees: int = 300, seed: int = 42):
    """Pincodes whose child-to-adult ratio an isolation forest isolates fastest."""
    from enumera.operators.anomaly import detect_anomalies as forest
    return forest(pincode_features(spark, data_dir), contamination=contamination, n_trees=n_trees, seed=seed)


def anomaly_locations(spark, data_dir, contamination: float = 0.001):
    from enumera.operators.anomaly import anomaly_locations as locate
    return locate(detect_anomalies(spark, data_dir, contamination), pincode_geography(spark, data_dir))


def anomaly_district_counts(spark, data_dir, contamination: float = 0.001, n: int = 10):
    from enumera.operators.anomaly import anomaly_district_counts as count_by_district
    return count_by_district(anomaly_locations(spark, data_dir, contamination), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

CLEAN_DEMOGRAPHIC_SQL = r"""
SELECT row_id, source_file,
       CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date,
       state, district, pincode,
       greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(CAST(demo_age_5_17 AS VARCHAR), '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              THEN CAST(regexp_replace(CAST(demo_age_5_17 AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0), 0.0) AS demo_age_5_17,
       greatest(coalesce(CASE WHEN regexp_full_match(regexp_replace(CAST(demo_age_17_ AS VARCHAR), '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              THEN CAST(regexp_replace(CAST(demo_age_17_ AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0), 0.0) AS demo_age_17_
FROM demographic_rows
WHERE state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL
  AND NOT regexp_full_match(state, '[0-9]+') AND NOT regexp_full_match(district, '[0-9]+')
  AND regexp_full_match(pincode, '[0-9]{5,6}')
"""

CLEANING_AUDIT_SQL = r"""
WITH r AS (
  SELECT CASE WHEN state IS NULL OR district IS NULL OR pincode IS NULL THEN 1
              WHEN regexp_full_match(state, '[0-9]+') OR regexp_full_match(district, '[0-9]+') THEN 2
              WHEN NOT regexp_full_match(pincode, '[0-9]{5,6}') THEN 3
              ELSE 0 END AS rule
  FROM demographic_rows)
SELECT count(*) AS rows_loaded,
       count(*) FILTER (WHERE rule = 1) AS removed_missing_geo,
       count(*) FILTER (WHERE rule = 2) AS removed_numeric_geo,
       count(*) FILTER (WHERE rule = 3) AS removed_bad_pincode,
       count(*) FILTER (WHERE rule = 0) AS rows_kept
FROM r
"""

DEMOGRAPHIC_FEATURES_SQL = f"""
SELECT row_id, source_file, date, state, district, pincode, demo_age_5_17, demo_age_17_,
       demo_age_5_17 / (demo_age_17_ + 1e-9) AS dependency_ratio,
       coalesce(demo_age_17_ - lag(demo_age_17_) OVER (PARTITION BY pincode ORDER BY date ASC NULLS LAST, row_id), 0.0)
         AS adult_change,
       demo_age_5_17 + demo_age_17_ AS total_population_proxy,
       demo_age_5_17 / (demo_age_5_17 + demo_age_17_ + 1e-9) AS child_share
FROM ({CLEAN_DEMOGRAPHIC_SQL}) c
"""

_F = f"({DEMOGRAPHIC_FEATURES_SQL}) f"

PINCODE_GEOGRAPHY_SQL = f"SELECT DISTINCT pincode, state, district FROM ({CLEAN_DEMOGRAPHIC_SQL}) c"

MIGRATION_INDEX_SQL = f"SELECT pincode, avg(adult_change) AS avg_monthly_adult_change FROM {_F} GROUP BY pincode"

TOP_MIGRATION_PINCODES_SQL = f"""
SELECT pincode, avg_monthly_adult_change,
       CAST(row_number() OVER (ORDER BY avg_monthly_adult_change DESC NULLS LAST, length(pincode), pincode) AS INTEGER) AS rank
FROM ({MIGRATION_INDEX_SQL}) m QUALIFY rank <= 20
"""

_MIGRATION_CLASS = """CASE WHEN avg_monthly_adult_change > 10 THEN 'High In-Migration'
            WHEN avg_monthly_adult_change > 2 THEN 'Moderate In-Migration'
            WHEN avg_monthly_adult_change >= -2 THEN 'Stable'
            WHEN avg_monthly_adult_change >= -10 THEN 'Moderate Out-Migration'
            ELSE 'High Out-Migration' END"""

_DISTRICT_MEANS = f"SELECT state, district, avg(adult_change) AS avg_monthly_adult_change FROM {_F} GROUP BY state, district"

DISTRICT_MIGRATION_SQL = f"SELECT *, {_MIGRATION_CLASS} AS migration_category FROM ({_DISTRICT_MEANS}) d"


def _ranked(inner: str, order: str, n: int, where: str = "") -> str:
    cond = f"WHERE {where}" if where else ""
    return (f"SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank "
            f"FROM ({inner}) x {cond} QUALIFY rank <= {n}")


TOP_IN_MIGRATION_SQL = _ranked(_DISTRICT_MEANS, "avg_monthly_adult_change DESC NULLS LAST, state, district", 15)
TOP_OUT_MIGRATION_SQL = _ranked(_DISTRICT_MEANS, "avg_monthly_adult_change ASC NULLS LAST, state, district", 15)
MIGRATION_CATEGORY_COUNTS_SQL = (f"SELECT migration_category, count(*) AS districts "
                                 f"FROM ({DISTRICT_MIGRATION_SQL}) d GROUP BY migration_category")
STATE_MIGRATION_SQL = f"SELECT state, avg(adult_change) AS avg_monthly_adult_change FROM {_F} GROUP BY state"

SHOCK_EVENTS_SQL = f"""
SELECT row_id, date, state, district, pincode, demo_age_17_, adult_change, shock FROM (
  SELECT *, adult_change - lag(adult_change) OVER (PARTITION BY pincode ORDER BY date ASC NULLS LAST, row_id) AS shock
  FROM {_F}) s
WHERE shock < -500
ORDER BY length(pincode), pincode, date ASC NULLS LAST, row_id LIMIT 10
"""

STATE_DEPENDENCY_SQL = _ranked(
    f"""SELECT state, CASE WHEN sum(demo_age_17_) <> 0 THEN sum(demo_age_5_17) / sum(demo_age_17_)
                           WHEN sum(demo_age_5_17) > 0 THEN CAST('Infinity' AS DOUBLE) END AS dependency_ratio
        FROM {_F} GROUP BY state""",
    "dependency_ratio DESC NULLS LAST, state", 10)

DISTRICT_PROFILE_SQL = (f"SELECT state, district, avg(adult_change) AS adult_change, avg(child_share) AS child_share, "
                        f"avg(dependency_ratio) AS dependency_ratio FROM {_F} GROUP BY state, district")

VULNERABLE_DISTRICTS_SQL = _ranked(DISTRICT_PROFILE_SQL, "adult_change ASC NULLS LAST, state, district", 15,
                                   "adult_change < -10 AND child_share > 0.2")

STRESS_INDEX_SQL = _ranked(
    f"SELECT state, district, -adult_change*0.5 + dependency_ratio*0.3 + child_share*0.2 AS stress_index "
    f"FROM ({DISTRICT_PROFILE_SQL}) p", "stress_index DESC NULLS LAST, state, district", 15)

STATE_CHILD_WORKLOAD_SQL = _ranked(f"SELECT state, sum(demo_age_5_17) AS children FROM {_F} GROUP BY state",
                                   "children DESC NULLS LAST, state", 10)
LOW_CHILD_ACTIVITY_SQL = _ranked(
    f"SELECT state, district, sum(demo_age_5_17) AS children FROM {_F} GROUP BY state, district",
    "children ASC NULLS LAST, state, district", 15)
DISTRICT_DEPENDENCY_SQL = _ranked(
    f"SELECT state, district, sum(demo_age_5_17) AS children, sum(demo_age_17_) AS adults, "
    f"sum(demo_age_5_17) / (sum(demo_age_17_) + 1e-9) AS dependency_ratio FROM {_F} GROUP BY state, district",
    "dependency_ratio DESC NULLS LAST, state, district", 10)
SERVICE_ACCESS_SQL = _ranked(
    f"SELECT state, district, avg(total_population_proxy) AS avg_monthly_activity FROM {_F} GROUP BY state, district",
    "avg_monthly_activity ASC NULLS LAST, state, district", 10)
URBAN_PRESSURE_SQL = _ranked(
    f"SELECT state, district, avg(adult_change) AS adult_inflow, avg(total_population_proxy) AS activity "
    f"FROM {_F} GROUP BY state, district", "adult_inflow DESC NULLS LAST, state, district", 10)
WELFARE_TARGETS_SQL = (f"SELECT * FROM ({DISTRICT_PROFILE_SQL}) p WHERE child_share > 0.25 AND adult_change < -5 "
                       f"ORDER BY state, district LIMIT 10")
STATE_WORKFORCE_SQL = _ranked(f"SELECT state, sum(demo_age_17_) AS adult_activity FROM {_F} GROUP BY state",
                              "adult_activity DESC NULLS LAST, state", 10)
LOW_ADULT_ACTIVITY_SQL = _ranked(
    f"SELECT state, district, sum(demo_age_17_) AS adult_activity FROM {_F} GROUP BY state, district",
    "adult_activity ASC NULLS LAST, state, district", 10)
INEQUALITY_INDEX_SQL = _ranked(
    f"""SELECT state, district, dependency, outflow, child_share,
               dependency*0.4 - outflow*0.4 + child_share*0.2 AS inequality_index
        FROM (SELECT state, district, avg(dependency_ratio) AS dependency, avg(adult_change) AS outflow,
                     avg(child_share) AS child_share FROM {_F} GROUP BY state, district) a""",
    "inequality_index DESC NULLS LAST, state, district", 10)
GROWTH_CANDIDATES_SQL = _ranked(_DISTRICT_MEANS, "avg_monthly_adult_change DESC NULLS LAST, state, district", 10,
                                "avg_monthly_adult_change > 15")
NATIONAL_ACTIVITY_SQL = (f"SELECT date, sum(total_population_proxy) AS total_population_proxy FROM {_F} "
                         f"WHERE date IS NOT NULL GROUP BY date")
PINCODE_FEATURES_SQL = (f"SELECT pincode, sum(demo_age_5_17) AS demo_age_5_17, sum(demo_age_17_) AS demo_age_17_, "
                        f"sum(demo_age_5_17) / (sum(demo_age_17_) + 1e-9) AS dependency_ratio FROM {_F} GROUP BY pincode")
