"""Queries that bring the three registries together by place: the pincode
directory, missing aliases and the district score card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import directory, places, rollup
from enumera.operators.enrolment import service_status
from enumera.operators.features import ADULT, CHILD
from enumera.plans.biometric import canonical_places_sql, py_strip_sql
from enumera.plans.demographic import DEMOGRAPHIC_FEATURES_SQL, demographic_features
from enumera.plans.enrolment import MIXED_DATE_SQL, typed_enrolment
from enumera.session import fresh_dir
from enumera.sources.files import csv_sink, parquet_sink
from enumera.sources.tables import (BIOMETRIC, DEMOGRAPHIC, DISTRICT_ALIASES, DISTRICT_HOMES, ENROLMENT,
                                    STATE_ALIASES, read_table)


def counted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    registries = [read_table(spark, data_dir, t) for t in (ENROLMENT, DEMOGRAPHIC, BIOMETRIC)]
    lookups = [read_table(spark, data_dir, t) for t in (STATE_ALIASES, DISTRICT_ALIASES, DISTRICT_HOMES)]
    return directory.counted_places(registries, *lookups)


def pincode_directory(spark, data_dir):
    """One agreed state and district for every pincode, so that joins on pincode give one place."""
    return directory.pincode_directory(counted_places(spark, data_dir))


def alias_suggestions(spark, data_dir):
    """Names that the alias tables don't resolve, with the place their pincodes point to."""
    return directory.alias_suggestions(counted_places(spark, data_dir))


def district_scorecard_job(spark, data_dir, out_dir: str | None = None, month: int = 9):
    """Write one score card per district, as Parquet and as CSV for the district offices."""
    out_dir = out_dir or fresh_dir(spark, "district_scorecard")
    aliases = [read_table(spark, data_dir, t) for t in (STATE_ALIASES, DISTRICT_ALIASES)]
    typed = typed_enrolment(spark, data_dir)

    def canonical(df: DataFrame) -> DataFrame:
        return places.normalize_geography(df, *aliases, district_col="district")

    def by_spelling(df: DataFrame, **sums) -> DataFrame:
        return canonical(df.groupBy("state", "district").agg(*[F.sum(c).alias(name) for name, c in sums.items()]))

    card = rollup.district_scorecard(
        by_spelling(typed, under_five=F.col("age_0_5"),
                    enrolments=F.col("age_0_5").cast("long") + F.col("age_5_17") + F.col("age_18_greater")),
        service_status(canonical(typed), month),
        by_spelling(read_table(spark, data_dir, BIOMETRIC), biometric_updates=F.coalesce("bio_age_5_17", F.lit(0))
                    + F.coalesce("bio_age_17_", F.lit(0))),
        by_spelling(demographic_features(spark, data_dir), child=F.col(CHILD), adult=F.col(ADULT),
                    change=F.col("adult_change"), changes=F.col("adult_change").isNotNull().cast("long")))
    parquet_sink(card, f"{out_dir}/scorecard")
    written = spark.read.parquet(f"{out_dir}/scorecard")
    csv_sink(written.coalesce(1), f"{out_dir}/scorecard-csv")  # one row per district: one file to hand out
    return written


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_ALL_DIGITS = "regexp_full_match({}, '[0-9]+')"

_COUNTED_PLACES_SQL = f"""
SELECT c.pincode, coalesce(h.state, c.state) AS state, c.district, count(*) AS n
FROM ({canonical_places_sql(f'''
  SELECT * FROM (SELECT state, district, pincode FROM enrolment_rows
                 UNION ALL SELECT state, district, pincode FROM demographic_rows
                 UNION ALL SELECT state, district, pincode FROM biometric_rows) r
  WHERE state IS NOT NULL AND district IS NOT NULL AND regexp_full_match(pincode, '[0-9]{{5,6}}')
    AND NOT {_ALL_DIGITS.format(py_strip_sql("state"))} AND NOT {_ALL_DIGITS.format(py_strip_sql("district"))}''')}) c
LEFT JOIN district_homes h ON h.district = c.district GROUP BY ALL
"""

_DIRECTORY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY pincode ORDER BY n DESC, state, district) AS place,
       sum(n) OVER (PARTITION BY pincode) AS total, count(*) OVER (PARTITION BY pincode) AS places
FROM ({_COUNTED_PLACES_SQL}) p
"""

PINCODE_DIRECTORY_SQL = f"""
SELECT pincode, state, district, CAST(total AS BIGINT) AS row_count, n / total AS agreement, places
FROM ({_DIRECTORY_SQL}) d WHERE place = 1
"""

ALIAS_SUGGESTIONS_SQL = f"""
WITH d AS ({_DIRECTORY_SQL}),
v AS (SELECT a.state, a.district, b.state AS suggested_state, b.district AS suggested_district, sum(a.n) AS n
      FROM d a JOIN d b ON a.pincode = b.pincode AND b.place = 1 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY state, district) AS total,
             row_number() OVER (PARTITION BY state, district ORDER BY n DESC, suggested_state, suggested_district) AS choice
      FROM v)
SELECT state, district, suggested_state, suggested_district, CAST(total AS BIGINT) AS row_count, n / total AS support
FROM r WHERE choice = 1 AND (state <> suggested_state OR district <> suggested_district)
"""

DISTRICT_SCORECARD_JOB_SQL = f"""
WITH e AS ({canonical_places_sql(f"SELECT * REPLACE ({MIXED_DATE_SQL} AS date) FROM enrolment_rows")}),
b AS ({canonical_places_sql("SELECT * FROM biometric_rows")}),
d AS ({canonical_places_sql(DEMOGRAPHIC_FEATURES_SQL)}),
p AS (SELECT state, district, pincode, sum(age_5_17) AS n FROM e
      WHERE month(date) = 9 AND pincode IS NOT NULL GROUP BY ALL),
t AS (SELECT *, avg(n) OVER w - stddev_samp(n) OVER w AS low FROM p WINDOW w AS (PARTITION BY state, district)),
u AS (
  SELECT state, district, age_0_5 AS under_five, age_0_5 + age_5_17 + age_18_greater AS enrolments, 0 AS underserved,
         0 AS biometric, NULL AS child, NULL AS adult, NULL AS change FROM e
  UNION ALL SELECT state, district, 0, 0, CASE WHEN n < greatest(0, low) THEN 1 ELSE 0 END, 0, NULL, NULL, NULL FROM t
  UNION ALL SELECT state, district, 0, 0, 0, coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0), NULL, NULL, NULL FROM b
  UNION ALL SELECT state, district, 0, 0, 0, 0, demo_age_5_17, demo_age_17_, adult_change FROM d)
SELECT state, district, CAST(sum(under_five) AS BIGINT) AS under_five, CAST(sum(enrolments) AS BIGINT) AS enrolments,
       CAST(sum(underserved) AS BIGINT) AS underserved_pincodes, CAST(sum(biometric) AS BIGINT) AS biometric_updates,
       coalesce(sum(child) + sum(adult), 0.0) AS demographic_updates, sum(child) / (sum(adult) + 1e-9) AS dependency_ratio,
       avg(change) AS adult_change,
       CASE WHEN avg(change) > 10 THEN 'High In-Migration' WHEN avg(change) > 2 THEN 'Moderate In-Migration'
            WHEN avg(change) >= -2 THEN 'Stable' WHEN avg(change) >= -10 THEN 'Moderate Out-Migration'
            WHEN avg(change) IS NOT NULL THEN 'High Out-Migration' END AS migration_category
FROM u WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY state, district
"""
