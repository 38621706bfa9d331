"""Enrolment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import enrolment as enr
from enumera.sources.tables import ENROLMENT, read_table


def typed_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.enrolment_to_typed(read_table(spark, data_dir, ENROLMENT))


def enrolment_to_typed(spark, data_dir):
    """Typed enrolment rows: parsed dates and 32-bit counts; bad values fail."""
    return typed_enrolment(spark, data_dir)


def daily_enrolment(spark, data_dir):
    return enr.daily_enrolment(typed_enrolment(spark, data_dir))


def weekday_enrolment(spark, data_dir):
    return enr.weekday_enrolment(typed_enrolment(spark, data_dir))


def state_month_summary(spark, data_dir, month: int = 9):
    return enr.state_month_summary(typed_enrolment(spark, data_dir), month)


def district_month_summary(spark, data_dir, month: int = 9, state: str | None = None):
    return enr.district_month_summary(typed_enrolment(spark, data_dir), month, state)


def pincode_variability(spark, data_dir):
    return enr.pincode_variability(enr.pincode_totals(typed_enrolment(spark, data_dir)))


def pincode_total_quantile(spark, data_dir, q: float = 0.95):
    return enr.pincode_total_quantile(enr.pincode_totals(typed_enrolment(spark, data_dir)), q)


def service_status(spark, data_dir, month: int = 9):
    return enr.service_status(typed_enrolment(spark, data_dir), month)


def service_status_trend(spark, data_dir):
    """Monthly service status of every pincode, to find localities that stay under-served."""
    return enr.service_status_trend(typed_enrolment(spark, data_dir))


def chronic_underservice(spark, data_dir, months: int = 12, min_months: int = 3):
    """Pincodes under-served in most recent months: the list a district office acts on."""
    return enr.chronic_underservice(service_status_trend(spark, data_dir), months, min_months)


def service_exceptions(spark, data_dir, month: int = 9):
    return enr.service_exceptions(enr.service_status(typed_enrolment(spark, data_dir), month))


def busiest_district(df: DataFrame) -> tuple[str, str]:
    """The (state, district) pair with the most rows; ties by name."""
    row = (df.dropna(subset=["state", "district"]).groupBy("state", "district").count()
             .orderBy(F.col("count").desc(), "state", "district").first())
    if row is None:
        raise ValueError("no rows with a state and district")
    return row["state"], row["district"]


def childcare_demand(spark, data_dir, state: str | None = None, district: str | None = None, n: int = 30):
    """Top pincodes of one district by under-five enrolments.

    Without a place, the district with the most enrolment rows is used.
    """
    typed = typed_enrolment(spark, data_dir)
    if state is None or district is None:
        state, district = busiest_district(read_table(spark, data_dir, ENROLMENT))
    return enr.childcare_demand(typed, state, district, n)


def age_correlation(spark, data_dir, month: int = 9, state: str | None = None):
    return enr.age_correlation(district_month_summary(spark, data_dir, month, state))


def age_trendline(spark, data_dir, month: int = 9, state: str | None = None):
    return enr.age_trendline(district_month_summary(spark, data_dir, month, state))


def residual_outliers(spark, data_dir, month: int = 9, state: str | None = None, n: int = 5):
    return enr.residual_outliers(age_trendline(spark, data_dir, month, state), n)


def place_catalog(spark, data_dir):
    return enr.place_catalog(read_table(spark, data_dir, ENROLMENT))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

MIXED_DATE_SQL = """CAST(CASE
  WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(date, '%d-%m-%Y')
  WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE)"""

ENROLMENT_TO_TYPED_SQL = f"""
SELECT row_id, source_file, {MIXED_DATE_SQL} AS date, state, district, pincode,
       CAST(age_0_5 AS INTEGER) AS age_0_5, CAST(age_5_17 AS INTEGER) AS age_5_17,
       CAST(age_18_greater AS INTEGER) AS age_18_greater
FROM enrolment_rows
"""

_T = f"({ENROLMENT_TO_TYPED_SQL}) t"

DAILY_ENROLMENT_SQL = f"""
SELECT date, age_group, enrolments FROM (
  SELECT date, CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(age_5_17) AS BIGINT) AS age_5_17,
         CAST(sum(age_18_greater) AS BIGINT) AS age_18_greater FROM {_T} GROUP BY date) d
UNPIVOT (enrolments FOR age_group IN (age_0_5, age_5_17, age_18_greater))
"""

WEEKDAY_ENROLMENT_SQL = f"""
SELECT weekday, weekday_order, age_group, mean_enrolments FROM (
  SELECT dayname(date) AS weekday, CAST(isodow(date) AS INTEGER) AS weekday_order,
         avg(age_0_5) AS age_0_5, avg(age_5_17) AS age_5_17, avg(age_18_greater) AS age_18_greater
  FROM {_T} GROUP BY ALL) w
UNPIVOT (mean_enrolments FOR age_group IN (age_0_5, age_5_17, age_18_greater))
"""

_SEPT = f"(SELECT * FROM {_T} WHERE month(date) = 9) s"

STATE_MONTH_SUMMARY_SQL = f"""
SELECT state, age_0_5, age_5_17, age_18_greater,
       CAST(row_number() OVER (ORDER BY age_0_5 + age_5_17 + age_18_greater DESC, state) AS INTEGER) AS rank
FROM (SELECT state, CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(age_5_17) AS BIGINT) AS age_5_17,
             CAST(sum(age_18_greater) AS BIGINT) AS age_18_greater
      FROM {_SEPT} WHERE state IS NOT NULL GROUP BY state) a
"""

DISTRICT_MONTH_SUMMARY_SQL = f"""
SELECT district, age_0_5, age_5_17, age_18_greater, age_0_5 + age_5_17 + age_18_greater AS total_enrollment
FROM (SELECT district, CAST(sum(age_0_5) AS BIGINT) AS age_0_5, CAST(sum(age_5_17) AS BIGINT) AS age_5_17,
             CAST(sum(age_18_greater) AS BIGINT) AS age_18_greater
      FROM {_SEPT} WHERE district IS NOT NULL GROUP BY district) a
"""

_PIN_TOTALS = (f"SELECT state, pincode, CAST(sum(age_0_5 + age_5_17 + age_18_greater) AS BIGINT) AS total "
               f"FROM {_T} WHERE state IS NOT NULL AND pincode IS NOT NULL GROUP BY state, pincode")

PINCODE_VARIABILITY_SQL = f"""
WITH t AS ({_PIN_TOTALS}),
q AS (SELECT state, count(*) AS pincodes, quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(total AS DOUBLE), 0.5) AS median, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3
      FROM t GROUP BY state)
SELECT q.state, pincodes, q1, median, q3,
       min(total) FILTER (WHERE total >= q1 - 1.5*(q3-q1) AND total <= q3 + 1.5*(q3-q1)) AS lower_whisker,
       max(total) FILTER (WHERE total >= q1 - 1.5*(q3-q1) AND total <= q3 + 1.5*(q3-q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (total >= q1 - 1.5*(q3-q1) AND total <= q3 + 1.5*(q3-q1))) AS outliers
FROM t JOIN q ON t.state = q.state GROUP BY q.state, pincodes, q1, median, q3
"""

PINCODE_TOTAL_QUANTILE_SQL = f"SELECT quantile_cont(CAST(total AS DOUBLE), 0.95) AS quantile FROM ({_PIN_TOTALS}) t"

SERVICE_STATUS_SQL = f"""
WITH a AS (SELECT state, district, pincode, CAST(sum(age_5_17) AS BIGINT) AS enrollment FROM {_SEPT}
           WHERE state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL GROUP BY ALL),
s AS (SELECT *, avg(enrollment) OVER (PARTITION BY state, district) AS mu,
             stddev_samp(enrollment) OVER (PARTITION BY state, district) AS sigma FROM a),
t AS (SELECT *, CASE WHEN sigma IS NULL THEN 0.0 ELSE greatest(0.0, mu - sigma) END AS low_thresh,
             mu + 2*sigma AS high_thresh FROM s)
SELECT state, district, pincode, enrollment, mu, sigma, low_thresh, high_thresh,
       CASE WHEN enrollment < low_thresh THEN 'Underserved' WHEN enrollment > high_thresh THEN 'Overserved'
            ELSE 'Normal' END AS status
FROM t
"""

SERVICE_STATUS_TREND_SQL = f"""
WITH a AS (SELECT state, district, strftime(date, '%Y-%m') AS month, pincode, CAST(sum(age_5_17) AS BIGINT) AS enrollment
           FROM {_T} WHERE state IS NOT NULL AND district IS NOT NULL AND pincode IS NOT NULL GROUP BY ALL),
s AS (SELECT *, avg(enrollment) OVER (PARTITION BY state, district, month) AS mu,
             stddev_samp(enrollment) OVER (PARTITION BY state, district, month) AS sigma FROM a)
SELECT state, district, month, pincode, enrollment, mu, sigma,
       CASE WHEN enrollment < (CASE WHEN sigma IS NULL THEN 0.0 ELSE greatest(0.0, mu - sigma) END) THEN 'Underserved'
            WHEN enrollment > mu + 2*sigma THEN 'Overserved' ELSE 'Normal' END AS status
FROM s
"""

CHRONIC_UNDERSERVICE_SQL = f"""
WITH t AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
           FROM ({SERVICE_STATUS_TREND_SQL}) x)
SELECT state, district, pincode, count(*) FILTER (WHERE status = 'Underserved') AS underserved_months,
       count(*) AS months_with_rows
FROM t WHERE m > (SELECT max(m) FROM t) - 12
GROUP BY state, district, pincode
HAVING count(*) FILTER (WHERE status = 'Underserved') >= 3
"""

SERVICE_EXCEPTIONS_SQL = f"SELECT * FROM ({SERVICE_STATUS_SQL}) x WHERE status <> 'Normal'"

CHILDCARE_DEMAND_SQL = f"""
WITH p AS (SELECT state, district FROM enrolment_rows WHERE state IS NOT NULL AND district IS NOT NULL
           GROUP BY state, district ORDER BY count(*) DESC, state, district LIMIT 1),
a AS (SELECT t.pincode, CAST(sum(t.age_0_5) AS BIGINT) AS age_0_5 FROM {_T}, p
      WHERE lower(t.state) = lower(p.state) AND lower(t.district) = lower(p.district) AND t.pincode IS NOT NULL
      GROUP BY t.pincode)
SELECT pincode, age_0_5, CAST(row_number() OVER (ORDER BY age_0_5 DESC, length(pincode), pincode) AS INTEGER) AS rank
FROM a QUALIFY rank <= 30
"""

AGE_CORRELATION_SQL = f"""
SELECT CASE WHEN stddev_samp(age_0_5) * stddev_samp(age_5_17) <> 0
            THEN covar_samp(age_0_5, age_5_17) / (stddev_samp(age_0_5) * stddev_samp(age_5_17)) END AS r,
       count(*) AS districts
FROM ({DISTRICT_MONTH_SUMMARY_SQL}) d
"""

AGE_TRENDLINE_SQL = f"""
WITH d AS ({DISTRICT_MONTH_SUMMARY_SQL}),
f AS (SELECT CASE WHEN var_samp(age_0_5) <> 0 THEN covar_samp(age_0_5, age_5_17) / var_samp(age_0_5) END AS slope,
             avg(age_0_5) AS mx, avg(age_5_17) AS my FROM d)
SELECT district, age_0_5, age_5_17, slope, my - slope*mx AS intercept, slope*age_0_5 + (my - slope*mx) AS fitted
FROM d, f
"""

RESIDUAL_OUTLIERS_SQL = f"""
SELECT district, age_0_5, age_5_17, fitted, abs(age_5_17 - fitted) AS abs_residual,
       CAST(row_number() OVER (ORDER BY abs(age_5_17 - fitted) DESC, district) AS INTEGER) AS rank
FROM ({AGE_TRENDLINE_SQL}) t WHERE fitted IS NOT NULL QUALIFY rank <= 5
"""

PLACE_CATALOG_SQL = """
WITH p AS (SELECT DISTINCT state, district FROM enrolment_rows WHERE state IS NOT NULL AND district IS NOT NULL)
SELECT state, district, count(*) OVER (PARTITION BY state) AS district_count FROM p
"""
