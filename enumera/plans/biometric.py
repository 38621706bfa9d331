"""Biometric queries and place-name queries over the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import biometric as bio
from enumera.operators import places
from enumera.operators.enrolment import enrolment_to_typed
from enumera.plans.enrolment import MIXED_DATE_SQL
from enumera.sources.tables import (BIOMETRIC, DISTRICT_ALIASES, DISTRICT_HOMES, ENROLMENT,
                                    REGION_SHAPES, STATE_ALIASES, read_table)


def typed_biometric(spark: SparkSession, data_dir: str) -> DataFrame:
    return bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC))


def yearly_totals(spark, data_dir):
    return bio.yearly_totals(typed_biometric(spark, data_dir))


def latest_records(spark, data_dir, n: int = 20):
    return bio.latest_records(typed_biometric(spark, data_dir), n)


def monthly_adult_contribution(spark, data_dir):
    return bio.monthly_adult_contribution(typed_biometric(spark, data_dir))


def daily_biometric(spark, data_dir):
    return bio.daily_biometric(typed_biometric(spark, data_dir))


def spike_and_drop(spark, data_dir):
    return bio.spike_and_drop(daily_biometric(spark, data_dir))


def state_biometric(spark, data_dir):
    return bio.state_biometric(read_table(spark, data_dir, BIOMETRIC), read_table(spark, data_dir, DISTRICT_HOMES))


def region_totals(spark, data_dir):
    return bio.region_totals(read_table(spark, data_dir, REGION_SHAPES), state_biometric(spark, data_dir))


def top_biometric_districts(spark, data_dir, n: int = 20):
    return bio.top_biometric_districts(read_table(spark, data_dir, BIOMETRIC), n)


def locality_loads(spark: SparkSession, data_dir: str, with_dates: bool = False) -> DataFrame:
    """Load sums per raw district spelling and pincode (and year and month),
    with the district renamed afterwards: the rename runs on groups, not rows."""
    rows = bio.row_load(read_table(spark, data_dir, BIOMETRIC))
    keys = ["district", "pincode"]
    if with_dates:
        rows = bio.with_strict_dates(rows).withColumns({"year": F.year("date"), "month": F.month("date")})
        keys += ["year", "month"]
    partial = rows.groupBy(*keys).agg(F.sum("load").alias("load"))
    renamed = places.renamed_districts(partial, read_table(spark, data_dir, DISTRICT_ALIASES))
    # A locality now has at most (spellings x months) rows, so one shuffle by
    # locality serves every later grouping that includes it (monthly sums,
    # means over years, per-locality totals) with no further exchange.
    return renamed.repartition("district", "pincode")


def load_share(spark, data_dir):
    return bio.load_share(locality_loads(spark, data_dir))


def seasonal_forecast(spark, data_dir):
    return bio.seasonal_forecast(locality_loads(spark, data_dir, with_dates=True))


def top_annual_spots(spark, data_dir, n: int = 20):
    return bio.top_annual_spots(seasonal_forecast(spark, data_dir), n)


def seasonal_matrix(spark, data_dir, n: int = 20, drop_months=(1, 2, 8)):
    seasonal = seasonal_forecast(spark, data_dir)
    return bio.seasonal_matrix(seasonal, bio.top_annual_spots(seasonal, n), drop_months)


def normalize_geography(spark, data_dir):
    """Biometric rows with canonical state and district names."""
    return places.normalize_geography(read_table(spark, data_dir, BIOMETRIC),
                                      read_table(spark, data_dir, STATE_ALIASES),
                                      read_table(spark, data_dir, DISTRICT_ALIASES))


def spike_attribution(spark, data_dir):
    """How far each district lay above or below its usual load on the spike and drop days."""
    rows = typed_biometric(spark, data_dir)
    load = F.coalesce(bio.CHILD, F.lit(0)) + F.coalesce(bio.ADULT, F.lit(0))
    spellings = rows.groupBy("state", "district", "date").agg(F.sum(load).alias("load"))
    named = places.normalize_geography(spellings, read_table(spark, data_dir, STATE_ALIASES),
                                       read_table(spark, data_dir, DISTRICT_ALIASES))
    return bio.spike_attribution(named, bio.daily_biometric(rows))


def most_corrected_state(district_aliases: DataFrame) -> str:
    """The canonical state with the most state-scoped district corrections."""
    row = (district_aliases.filter(F.col("state").isNotNull()).groupBy("state").count()
           .orderBy(F.col("count").desc(), F.col("state")).first())
    if row is None:
        raise ValueError("no state-scoped district corrections")
    return row["state"]


def merge_district_duplicates(spark, data_dir, state: str | None = None):
    """One state's enrolment rows with canonical districts, equal keys merged.

    Without a state, the one with the most scoped district corrections is used.
    """
    aliases = read_table(spark, data_dir, DISTRICT_ALIASES)
    state = state or most_corrected_state(aliases)
    typed = enrolment_to_typed(read_table(spark, data_dir, ENROLMENT))
    return places.merge_district_duplicates(typed, state, read_table(spark, data_dir, STATE_ALIASES), aliases)


def district_census(spark, data_dir, state: str | None = None):
    return places.district_census(merge_district_duplicates(spark, data_dir, state))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def py_title_sql(expr: str) -> str:
    """Python str.title() in DuckDB: capital after any non-cased character."""
    low = f"lower({expr})"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({low}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({low}, i - 1, 1), '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]') "
            f"THEN upper(substr({low}, i, 1)) ELSE substr({low}, i, 1) END), '') END)")


def py_strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


STRICT_DATE_SQL = "CAST(strptime(date, '%d-%m-%Y') AS DATE)"

_BT = f"(SELECT *, {STRICT_DATE_SQL} AS d, bio_age_5_17 + bio_age_17_ AS row_load FROM biometric_rows) b"

YEARLY_TOTALS_SQL = f"SELECT CAST(year(d) AS INTEGER) AS year, CAST(coalesce(sum(row_load), 0) AS BIGINT) AS total FROM {_BT} GROUP BY 1"

LATEST_RECORDS_SQL = f"""
SELECT row_id, date, total, CAST(row_number() OVER (ORDER BY date, row_id) AS INTEGER) AS rank FROM (
  SELECT row_id, d AS date, row_load AS total FROM {_BT} ORDER BY d DESC, row_id DESC LIMIT 20) x
"""

MONTHLY_ADULT_CONTRIBUTION_SQL = f"""
SELECT strftime(d, '%Y-%m') AS year_month,
       CASE WHEN coalesce(sum(bio_age_17_), 0) + coalesce(sum(bio_age_5_17), 0) <> 0 THEN
         round_even(CAST(coalesce(sum(bio_age_17_), 0) AS DOUBLE)
                    / (coalesce(sum(bio_age_17_), 0) + coalesce(sum(bio_age_5_17), 0)) * 100, 2) END AS adult_pct
FROM {_BT} GROUP BY 1
"""

DAILY_BIOMETRIC_SQL = f"""
SELECT d AS date, CAST(coalesce(sum(bio_age_5_17), 0) AS BIGINT) AS bio_age_5_17,
       CAST(coalesce(sum(bio_age_17_), 0) AS BIGINT) AS bio_age_17_,
       CAST(coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS BIGINT) AS total
FROM {_BT} GROUP BY d
"""

SPIKE_AND_DROP_SQL = f"""
WITH d AS ({DAILY_BIOMETRIC_SQL})
SELECT * FROM (SELECT 'spike' AS kind, date, total FROM d ORDER BY total DESC, date LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'drop' AS kind, date, total FROM d ORDER BY total ASC, date LIMIT 1)
"""

_CLEAN_PLACES = f"""
SELECT b.*, coalesce(h.state, {py_title_sql(py_strip_sql('b.state'))}) AS state_clean
FROM biometric_rows b LEFT JOIN district_homes h ON h.district = {py_title_sql(py_strip_sql('b.district'))}
"""

STATE_BIOMETRIC_SQL = f"""
SELECT state_clean, CAST(coalesce(sum(bio_age_5_17), 0) AS BIGINT) AS bio_age_5_17,
       CAST(coalesce(sum(bio_age_17_), 0) AS BIGINT) AS bio_age_17_,
       CAST(coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS BIGINT) AS total_biometric
FROM ({_CLEAN_PLACES}) c WHERE state_clean IS NOT NULL GROUP BY state_clean
"""

REGION_TOTALS_SQL = f"""
WITH s AS (SELECT upper({py_strip_sql('state_clean')}) AS k, CAST(sum(bio_age_5_17) AS BIGINT) AS bio_age_5_17,
                  CAST(sum(bio_age_17_) AS BIGINT) AS bio_age_17_, CAST(sum(total_biometric) AS BIGINT) AS total_biometric
           FROM ({STATE_BIOMETRIC_SQL}) x GROUP BY 1)
SELECT r.region_name, r.geometry, s.bio_age_5_17, s.bio_age_17_, s.total_biometric
FROM region_shapes r LEFT JOIN s ON upper({py_strip_sql('r.region_name')}) = s.k
"""

TOP_BIOMETRIC_DISTRICTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_biometric DESC, district_clean) AS INTEGER) AS rank FROM (
  SELECT district_clean, CAST(coalesce(sum(bio_age_5_17), 0) AS BIGINT) AS bio_age_5_17,
         CAST(coalesce(sum(bio_age_17_), 0) AS BIGINT) AS bio_age_17_,
         CAST(coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS BIGINT) AS total_biometric
  FROM (SELECT *, {py_title_sql(py_strip_sql('district'))} AS district_clean FROM biometric_rows) b
  WHERE district_clean IS NOT NULL GROUP BY district_clean) a
QUALIFY rank <= 20
"""

_RENAMES = f"""(SELECT t, min(district) AS new_name FROM (
    SELECT {py_title_sql(py_strip_sql('alias'))} AS t, district FROM district_aliases WHERE state IS NULL) x GROUP BY t)"""

_LOCALITY_LOADS_SQL = f"""
SELECT coalesce(r.new_name, b.t) AS district, b.pincode, b.load, b.date FROM (
  SELECT {py_title_sql(py_strip_sql('district'))} AS t, pincode, bio_age_5_17 + bio_age_17_ AS load, date
  FROM biometric_rows) b LEFT JOIN {_RENAMES} r ON r.t = b.t
"""

LOAD_SHARE_SQL = f"""
WITH a AS (SELECT district, pincode, CAST(coalesce(sum(load), 0) AS BIGINT) AS load FROM ({_LOCALITY_LOADS_SQL}) l
           WHERE district IS NOT NULL AND pincode IS NOT NULL GROUP BY ALL)
SELECT district, pincode, load, load / sum(load) OVER () AS share FROM a
"""

SEASONAL_FORECAST_SQL = f"""
SELECT month, district, pincode, avg(load) AS predicted_monthly_load FROM (
  SELECT year(d) AS year, CAST(month(d) AS INTEGER) AS month, district, pincode, CAST(coalesce(sum(load), 0) AS BIGINT) AS load
  FROM (SELECT *, CAST(strptime(date, '%d-%m-%Y') AS DATE) AS d FROM ({_LOCALITY_LOADS_SQL}) l) x
  WHERE district IS NOT NULL AND pincode IS NOT NULL GROUP BY ALL) m
GROUP BY month, district, pincode
"""

TOP_ANNUAL_SPOTS_SQL = f"""
SELECT district, pincode, district || ' (' || pincode || ')' AS spot_label, annual_load,
       CAST(row_number() OVER (ORDER BY annual_load DESC, district, pincode) AS INTEGER) AS rank
FROM (SELECT district, pincode, sum(predicted_monthly_load) AS annual_load FROM ({SEASONAL_FORECAST_SQL}) s GROUP BY ALL) a
QUALIFY rank <= 20
"""

SEASONAL_MATRIX_SQL = f"""
WITH s AS ({SEASONAL_FORECAST_SQL}), t AS ({TOP_ANNUAL_SPOTS_SQL}),
m AS (SELECT CAST(unnest([3, 4, 5, 6, 7, 9, 10, 11, 12]) AS INTEGER) AS month)
SELECT t.spot_label, t.rank, m.month, coalesce(s.predicted_monthly_load, 0.0) AS load
FROM t CROSS JOIN m LEFT JOIN s ON s.district = t.district AND s.pincode = t.pincode AND s.month = m.month
"""

CANONICAL_STATE_EXPR = f"""coalesce((SELECT min(a.state) FROM state_aliases a WHERE a.alias = {py_title_sql(py_strip_sql('x.state'))}),
                            {py_title_sql(py_strip_sql('x.state'))})"""

DISTRICT_TEXT_EXPR = "regexp_replace(replace(" + py_strip_sql("lower(x.district)") + ", '&', 'and'), '\\s+', ' ', 'g')"


def canonical_places_sql(source: str) -> str:
    """The rows of ``source`` with canonical ``state`` and ``district``, and some helper columns."""
    return f"""
SELECT f.* REPLACE (f.cstate AS state, {py_title_sql("f.fixed")} AS district) FROM (
  SELECT s.*, coalesce((SELECT min(a.district) FROM district_aliases a WHERE a.alias = s.dtext AND a.state = s.cstate),
                       (SELECT min(a.district) FROM district_aliases a WHERE a.alias = s.dtext AND a.state IS NULL),
                       s.dtext) AS fixed
  FROM (SELECT x.*, {CANONICAL_STATE_EXPR} AS cstate, {DISTRICT_TEXT_EXPR} AS dtext FROM ({source}) x) s) f"""


NORMALIZE_GEOGRAPHY_SQL = f"""
SELECT row_id, source_file, date, state, district, pincode, bio_age_5_17, bio_age_17_
FROM ({canonical_places_sql("SELECT * FROM biometric_rows")}) c
"""

SPIKE_ATTRIBUTION_SQL = f"""
WITH n AS (SELECT date, total, isodow(date) AS dow, count(*) OVER (PARTITION BY isodow(date)) AS dates
           FROM ({DAILY_BIOMETRIC_SQL}) d),
k AS (SELECT s.kind, n.* FROM ({SPIKE_AND_DROP_SQL}) s JOIN n ON n.date = s.date),
l AS (SELECT state, district, {STRICT_DATE_SQL} AS d, coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0) AS load
      FROM ({canonical_places_sql("SELECT * FROM biometric_rows")}) c),
g AS (SELECT k.kind, l.state, l.district, k.date, k.dates,
             CAST(coalesce(sum(load) FILTER (l.d = k.date), 0) AS BIGINT) AS load,
             coalesce(sum(load) FILTER (l.d <> k.date AND isodow(l.d) = k.dow), 0) AS others
      FROM l CROSS JOIN k GROUP BY ALL)
SELECT kind, state, district, date, load, CASE WHEN dates > 1 THEN others / (dates - 1) END AS usual,
       CASE WHEN dates > 1 THEN load - others / (dates - 1) END AS excess
FROM g
"""

_ENROL_CANON = f"""
SELECT x.*, {CANONICAL_STATE_EXPR} AS cstate, regexp_replace({py_strip_sql("lower(x.district)")}, '\\s+', ' ', 'g') AS dkey
FROM (SELECT * REPLACE ({MIXED_DATE_SQL} AS date) FROM enrolment_rows) x
"""

_TARGET = "(SELECT state FROM district_aliases WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)"

MERGE_DISTRICT_DUPLICATES_SQL = f"""
WITH p AS (SELECT state AS target FROM {_TARGET} t),
e AS (SELECT c.*, p.target FROM ({_ENROL_CANON}) c, p WHERE c.cstate = p.target),
f AS (SELECT e.*, coalesce((SELECT min(a.district) FROM district_aliases a WHERE a.alias = e.dkey AND a.state = e.target),
                           (SELECT min(a.district) FROM district_aliases a WHERE a.alias = e.dkey AND a.state IS NULL)) AS fixed
      FROM e)
SELECT date, target AS state, coalesce(fixed, {py_title_sql("dkey")}) AS district, pincode,
       CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(age_5_17) AS BIGINT) AS age_5_17,
       CAST(sum(age_18_greater) AS BIGINT) AS age_18_greater
FROM f GROUP BY ALL
"""

DISTRICT_CENSUS_SQL = f"""
SELECT count(DISTINCT district) AS district_count, list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)) AS districts
FROM ({MERGE_DISTRICT_DUPLICATES_SQL}) m
"""
