"""Queries on how districts report over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import cleaning, places, trends
from enumera.operators.biometric import with_strict_dates
from enumera.operators.enrolment import enrolment_to_typed
from enumera.plans.biometric import STRICT_DATE_SQL, py_title_sql
from enumera.plans.demographic import CLEAN_DEMOGRAPHIC_SQL
from enumera.plans.enrolment import MIXED_DATE_SQL
from enumera.plans.profile import LOCALITY_ACTIVITY_ROLLUP_SQL, _canon_district, _canon_sql, locality_activity_rollup
from enumera.session import materialize
from enumera.sources.tables import BIOMETRIC, DEMOGRAPHIC, DISTRICT_ALIASES, ENROLMENT, STATE_ALIASES, read_table


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each district's activity grows or shrinks: twelve-month totals against those of a year earlier."""
    return trends.activity_trend(locality_activity_rollup(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days on which a district sent a registry nothing, which distort its seasons and forecasts."""
    spot = ["state", "district", "date"]
    # A date is parsed once for each spelling of a place and day, not for every row.
    tables = {"enrolment": enrolment_to_typed(read_table(spark, data_dir, ENROLMENT).dropDuplicates(spot)),
              "demographic": cleaning.clean_demographic(read_table(spark, data_dir, DEMOGRAPHIC)),
              "biometric": with_strict_dates(read_table(spark, data_dir, BIOMETRIC).dropDuplicates(spot))}
    # Names are canonicalised on the distinct spellings of each day.
    days = reduce(DataFrame.unionByName, [
        t.select(F.lit(name).alias("registry"), "state", "district", "date").dropna().distinct() for name, t in tables.items()])
    named = places.normalize_geography(days, read_table(spark, data_dir, STATE_ALIASES), read_table(spark, data_dir, DISTRICT_ALIASES),
                                       district_col="district")
    # The gaps need the days several times over, so the registries are read once and their few distinct days are kept.
    return trends.reporting_gaps(materialize(named.distinct(), "reporting_days"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

ACTIVITY_TREND_SQL = f"""
WITH r AS (SELECT *, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS m FROM ({LOCALITY_ACTIVITY_ROLLUP_SQL})),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM r), (SELECT max(m) FROM r), INTERVAL 1 MONTH)) AS DATE) AS m),
years AS (SELECT p.state, p.district, c.m, sum(r.enrolments) AS e, sum(r.demographic_updates) AS d, sum(r.biometric_updates) AS b
          FROM (SELECT DISTINCT state, district FROM r) p CROSS JOIN months c
          LEFT JOIN r ON r.state = p.state AND r.district = p.district AND r.m <= c.m AND r.m > c.m - INTERVAL 12 MONTH
          WHERE c.m >= (SELECT min(m) FROM r) + INTERVAL 11 MONTH GROUP BY ALL)
SELECT y.state, y.district, strftime(y.m, '%Y-%m') AS month, CAST(coalesce(y.e, 0) AS BIGINT) AS enrolments,
       coalesce(y.d, 0) AS demographic_updates, CAST(coalesce(y.b, 0) AS BIGINT) AS biometric_updates,
       coalesce(y.e, 0) / nullif(CAST(o.e AS DOUBLE), 0) AS enrolment_ratio, coalesce(y.d, 0) / nullif(o.d, 0) AS demographic_ratio,
       coalesce(y.b, 0) / nullif(CAST(o.b AS DOUBLE), 0) AS biometric_ratio
FROM years y LEFT JOIN years o ON o.state = y.state AND o.district = y.district AND o.m = y.m - INTERVAL 12 MONTH
"""

REPORTING_GAPS_SQL = f"""
WITH e AS ({_canon_sql("SELECT * FROM enrolment_rows", MIXED_DATE_SQL)}),
dm AS ({_canon_sql(CLEAN_DEMOGRAPHIC_SQL, "x.date")}),
b AS ({_canon_sql("SELECT * FROM biometric_rows", STRICT_DATE_SQL.replace("date", "x.date", 1))}),
parts AS (SELECT 'enrolment' AS registry, cstate AS state, {_canon_district("e")} AS fixed, d FROM e
          UNION ALL SELECT 'demographic', cstate, {_canon_district("dm")}, d FROM dm
          UNION ALL SELECT 'biometric', cstate, {_canon_district("b")}, d FROM b),
seen AS (SELECT DISTINCT registry, state, {py_title_sql("fixed")} AS district, CAST(d AS DATE) AS day
         FROM parts WHERE state IS NOT NULL AND fixed IS NOT NULL AND d IS NOT NULL),
periods AS (SELECT registry, min(day) AS a, max(day) AS z, count(DISTINCT (state, district)) AS places FROM seen GROUP BY registry),
calendar AS (SELECT registry, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM periods),
places AS (SELECT DISTINCT registry, state, district FROM seen),
silent AS (SELECT p.*, c.day FROM places p JOIN calendar c USING (registry) ANTI JOIN seen s
           ON s.registry = p.registry AND s.state = p.state AND s.district = p.district AND s.day = c.day),
shares AS (SELECT registry, day, count(*) / any_value(p.places) AS share FROM silent JOIN periods p USING (registry) GROUP BY registry, day),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY registry, state, district ORDER BY day) AS INTEGER) AS run
         FROM silent JOIN shares USING (registry, day))
SELECT registry, state, district, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, avg(share) AS silent_share
FROM runs GROUP BY registry, state, district, run
"""
