"""Export quality queries over all three registries."""

from __future__ import annotations

from pyspark.sql import functions as F

from enumera.functions.dates import parse_day_first, parse_mixed
from enumera.operators import forecast as fc
from enumera.operators import quality
from enumera.operators.biometric import row_load, with_strict_dates
from enumera.operators.places import normalize_geography
from enumera.sources.tables import (BIOMETRIC, DEMOGRAPHIC, DISTRICT_ALIASES, ENROLMENT, STATE_ALIASES,
                                    read_table)

CONTENT = {
    DEMOGRAPHIC: ["date", "state", "district", "pincode", "demo_age_5_17", "demo_age_17_"],
    BIOMETRIC: ["date", "state", "district", "pincode", "bio_age_5_17", "bio_age_17_"],
    ENROLMENT: ["date", "state", "district", "pincode", "age_0_5", "age_5_17", "age_18_greater"],
}
DAY = {
    DEMOGRAPHIC: lambda c: F.unix_date(parse_day_first(c)),
    BIOMETRIC: lambda c: F.unix_date(parse_day_first(c)),
    ENROLMENT: lambda c: F.unix_date(parse_mixed(c)),
}


def resent_copies(spark, data_dir):
    """Re-sent copies of earlier rows per shard of each registry export."""
    parts = [quality.resent_copies(read_table(spark, data_dir, t), cols, t) for t, cols in CONTENT.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_profile(spark, data_dir, late_after_days: int = 7):
    """Rows that arrive behind the delivery front, per shard of each export."""
    parts = [quality.late_arrival_profile(read_table(spark, data_dir, t), DAY[t](F.col("date")), t, late_after_days)
             for t in CONTENT]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def district_load_forecast(spark, data_dir, horizon: int = 90):
    """Daily biometric load forecast per canonical (state, district), one model each."""
    rows = row_load(with_strict_dates(read_table(spark, data_dir, BIOMETRIC)).dropna(subset=["state", "district"]))
    partial = rows.groupBy("state", "district", "date").agg(F.sum("load").alias("load"))
    canon = normalize_geography(partial, read_table(spark, data_dir, STATE_ALIASES),
                                read_table(spark, data_dir, DISTRICT_ALIASES), district_col="district")
    series = (canon.groupBy("state", "district", F.col("date").alias("ds"))
              .agg(F.coalesce(F.sum("load"), F.lit(0)).cast("double").alias("y")))
    out = fc.forecast_series(series, ["state", "district"], horizon=horizon, changepoint_prior_scale=0.5)
    return out.select("state", "district", "date", *[F.greatest(F.col(c), F.lit(0.0)).alias(c)
                                                      for c in ("yhat", "yhat_lower", "yhat_upper")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _resent_sql(table: str) -> str:
    cols = ", ".join(CONTENT[table])
    return f"""SELECT '{table}' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE rn > 1) AS resent_copies
FROM (SELECT source_file, row_number() OVER (PARTITION BY {cols} ORDER BY row_id) AS rn FROM {table}) x
GROUP BY source_file"""


RESENT_COPIES_SQL = "\nUNION ALL\n".join(_resent_sql(t) for t in CONTENT)

_DAY_SQL = {
    DEMOGRAPHIC: "CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END",
    BIOMETRIC: "CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END",
}


def _late_sql(table: str) -> str:
    from enumera.plans.enrolment import MIXED_DATE_SQL
    day = _DAY_SQL.get(table, MIXED_DATE_SQL)
    return f"""SELECT '{table}' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE days_late > 7) AS late_rows, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM (SELECT source_file, CASE WHEN d IS NOT NULL THEN greatest(coalesce(prior - d, 0), 0) END AS days_late
      FROM (SELECT source_file, d, max(d) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
            FROM (SELECT row_id, source_file, {day} AS d FROM {table}) a) b) c
GROUP BY source_file"""


LATE_ARRIVAL_PROFILE_SQL = "\nUNION ALL\n".join(_late_sql(t) for t in CONTENT)
