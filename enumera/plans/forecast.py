"""Load forecast and capacity queries, and the jobs that write them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.functions.numbers import round_half_even
from enumera.operators import biometric as bio
from enumera.operators import forecast as fc
from enumera.operators.load_plan import faded, split_load
from enumera.operators.places import normalize_geography, normalize_state
from enumera.operators.ranking import top_n
from enumera.plans.biometric import daily_biometric, load_share, locality_loads, seasonal_forecast
from enumera.session import fresh_dir
from enumera.sources.files import write_result
from enumera.sources.tables import BIOMETRIC, DISTRICT_ALIASES, STATE_ALIASES, read_table

log = logging.getLogger(__name__)

CAPACITY_PRIOR_SCALE = 0.5     # flexible trend for the 180-day capacity plan
FUTURE_PRIOR_SCALE = 0.001     # stiff trend for the long-range peak
FUTURE_UNTIL = "2026-12-31"


def national_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ds, y): per date, the sum of both bands over all rows."""
    return daily_biometric(spark, data_dir).select(F.col("date").alias("ds"), F.col("total").cast("double").alias("y"))


def national_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ds, y): per date, the sum of row loads (rows with a missing band skipped)."""
    rows = bio.row_load(bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC)))
    return rows.groupBy(F.col("date").alias("ds")).agg(F.coalesce(F.sum("load"), F.lit(0)).cast("double").alias("y"))


def capacity_forecast(spark, data_dir, horizon: int = 180):
    """The 180-day national forecast with capacity figures."""
    forecast = fc.forecast_series(national_total_series(spark, data_dir), [], horizon=horizon,
                                  changepoint_prior_scale=CAPACITY_PRIOR_SCALE, yearly=True, weekly=True)
    return fc.capacity_table(forecast)


def capacity_forecast_job(spark, data_dir, out_dir: str | None = None, horizon: int = 180, as_csv: bool = False):
    """Write the capacity table (on request as CSV too), report the ten busiest days, return the table."""
    out_dir = out_dir or fresh_dir(spark, "capacity_forecast")
    table = write_result(capacity_forecast(spark, data_dir, horizon), f"{out_dir}/capacity", as_csv)
    for r in fc.peak_load_days(table, 10).collect():
        log.info("peak day %s: %s concurrent sessions", r["date"], r["est_max_concurrent"])
    return table


def load_plan_job(spark, data_dir, out_dir: str | None = None, horizon: int = 180):
    """Write every district's part of the national forecast that capacity is bought on, per day."""
    out_dir = out_dir or fresh_dir(spark, "load_plan")
    national = fc.forecast_series(national_total_series(spark, data_dir), [], horizon=horizon, origins=0,
                                  changepoint_prior_scale=CAPACITY_PRIOR_SCALE, yearly=True, weekly=True)
    rows = bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC))
    load = F.coalesce(bio.CHILD, F.lit(0)) + F.coalesce(bio.ADULT, F.lit(0))
    past = rows.groupBy("state", "district").agg(F.sum(faded(load, F.col("date"), rows.agg(F.max("date")).scalar())).alias("load"))
    named = normalize_geography(past, read_table(spark, data_dir, STATE_ALIASES), read_table(spark, data_dir, DISTRICT_ALIASES),
                                district_col="district")
    forecast = national.select("date", F.greatest(F.col("yhat"), F.lit(0.0)).alias("national_load"))
    return write_result(split_load(named, forecast), f"{out_dir}/plan")


def peak_load_days(spark, data_dir, n: int = 10):
    return fc.peak_load_days(capacity_forecast(spark, data_dir), n)


def capacity_metrics(spark, data_dir):
    """Capacity figures with the observed daily totals standing in for a forecast."""
    daily = daily_biometric(spark, data_dir).select("date", F.col("total").cast("double").alias("u"))
    return fc.capacity_metrics(daily).select("date", "pred_total", "pred_peak_hour", "pred_peak_rps",
                                             "est_max_concurrent")


def peak_future_load(spark, data_dir, until: str = FUTURE_UNTIL):
    """Largest unclipped national forecast after the last observed day up to ``until``."""
    forecast = fc.forecast_series(national_load_series(spark, data_dir), [], horizon=None, until=until,
                                  changepoint_prior_scale=FUTURE_PRIOR_SCALE, yearly=True, weekly=True)
    return fc.peak_of(forecast)


def future_load(spark, data_dir, until: str = FUTURE_UNTIL):
    return fc.allocate_peak_load(load_share(spark, data_dir), peak_future_load(spark, data_dir, until))


def top_future_districts_of(future: DataFrame, n: int = 20) -> DataFrame:
    agg = future.groupBy("district").agg(F.sum("future_biometric_load").cast("long").alias("future_load"))
    return top_n(agg, [F.col("future_load").desc(), F.col("district").asc()], n)


def top_future_districts(spark, data_dir, n: int = 20):
    return top_future_districts_of(future_load(spark, data_dir), n)


def future_load_job(spark, data_dir, out_dir: str | None = None, until: str = FUTURE_UNTIL, as_csv: bool = False):
    """Write future load per locality, the top districts, and the seasonal tables, on request as CSV too."""
    out_dir = out_dir or fresh_dir(spark, "future_load")
    # Monthly load per locality (raw rows reduced, names canonicalised) is
    # written once and feeds both branches: the shares sum its months, the
    # seasonal table averages them over years.
    months = write_result(locality_loads(spark, data_dir, with_dates=True), f"{out_dir}/locality_months")
    peak = peak_future_load(spark, data_dir, until)
    future = write_result(fc.allocate_peak_load(bio.load_share(months), peak), f"{out_dir}/future_load", as_csv)
    write_result(top_future_districts_of(future, 20), f"{out_dir}/top_districts", as_csv)
    seasonal = write_result(bio.seasonal_forecast(months), f"{out_dir}/seasonal_forecast", as_csv)
    matrix = bio.seasonal_matrix(seasonal, bio.top_annual_spots(seasonal, 20))
    write_result(matrix, f"{out_dir}/seasonal_matrix", as_csv)
    return future


def allocation_consistency(spark, data_dir, until: str = FUTURE_UNTIL, future: DataFrame | None = None):
    """Allocated loads next to ``round_half_even(share * peak)`` for every locality.

    ``future`` is the written table of :func:`future_load_job`, which runs now
    unless its result is given.
    """
    shares = load_share(spark, data_dir)
    peak_df = peak_future_load(spark, data_dir, until)
    future = future if future is not None else future_load_job(spark, data_dir, until=until)
    joined = shares.join(future, ["district", "pincode"])
    return joined.select("district", "pincode", "share", "future_biometric_load",
                         round_half_even(F.col("share") * peak_df.select("peak").scalar()).cast("long").alias("expected"))


def state_load_forecast(spark, data_dir, horizon: int = 180):
    """180-day forecast of each canonical state's daily load, one model per state."""
    rows = bio.row_load(bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC)))
    partial = rows.filter(F.col("state").isNotNull()).groupBy("state", F.col("date").alias("ds")).agg(
        F.sum("load").alias("load"))
    canon = normalize_state(partial, read_table(spark, data_dir, STATE_ALIASES))
    series = canon.groupBy("state", "ds").agg(F.coalesce(F.sum("load"), F.lit(0)).cast("double").alias("y"))
    out = fc.forecast_series(series, ["state"], horizon=horizon, changepoint_prior_scale=CAPACITY_PRIOR_SCALE)
    return _clipped(out, ["state"])


def forecast_backtest_job(spark, data_dir, out_dir: str | None = None, horizon: int = 180, every: int = 90,
                          least_history: int = 540):
    """Write how the national and state forecasts would have met past days, and their accuracy.

    Cutoffs lie ``horizon`` days before the last date and every ``every`` days
    earlier, while ``least_history`` days of data come before them.
    """
    out_dir = out_dir or fresh_dir(spark, "forecast_backtest")
    nation = national_total_series(spark, data_dir)
    rows = bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC)).filter(F.col("state").isNotNull())
    load = F.coalesce(bio.CHILD, F.lit(0)) + F.coalesce(bio.ADULT, F.lit(0))
    spellings = rows.groupBy("state", F.col("date").alias("ds")).agg(F.sum(load).alias("y"))
    states = (normalize_state(spellings, read_table(spark, data_dir, STATE_ALIASES)).groupBy("state", "ds")
              .agg(F.sum("y").cast("double").alias("y")))
    first, last = F.date_add(F.min("ds"), least_history), F.date_sub(F.max("ds"), horizon)
    step = F.make_dt_interval(F.lit(-every))
    cutoffs = nation.agg(F.when(first <= last, F.sequence(last, first, step)).alias("cutoffs")).scalar()
    country = fc.backtest(nation, [], cutoffs, horizon, changepoint_prior_scale=CAPACITY_PRIOR_SCALE,
                          yearly=True, weekly=True).withColumn("state", F.lit(None).cast("string"))
    by_state = fc.backtest(states, ["state"], cutoffs, horizon, changepoint_prior_scale=CAPACITY_PRIOR_SCALE)
    tested = write_result(by_state.unionByName(country), f"{out_dir}/backtest")
    accuracy = write_result(fc.forecast_accuracy(tested, ["state"]), f"{out_dir}/accuracy")
    for r in accuracy.orderBy("state", "cutoff").toLocalIterator():
        log.info("%s from %s: mean absolute error %.0f, %.0f%% of days inside the interval", r["state"] or "country",
                 r["cutoff"], r["mean_absolute_error"], 100 * r["inside_interval"])
    return tested


def pincode_load_forecast(spark, data_dir, horizon: int = 28):
    """Short-horizon forecast of every pincode's daily load, thousands of models at once."""
    rows = bio.row_load(bio.with_strict_dates(read_table(spark, data_dir, BIOMETRIC)))
    series = (rows.filter(F.col("pincode").isNotNull()).groupBy("pincode", F.col("date").alias("ds"))
              .agg(F.coalesce(F.sum("load"), F.lit(0)).cast("double").alias("y")))
    out = fc.forecast_series(series, ["pincode"], horizon=horizon, changepoint_prior_scale=CAPACITY_PRIOR_SCALE, robust=False, origins=1)
    return _clipped(out, ["pincode"])


def _clipped(out: DataFrame, keys) -> DataFrame:
    return out.select(*keys, "date", *[F.greatest(F.col(c), F.lit(0.0)).alias(c)
                                       for c in ("yhat", "yhat_lower", "yhat_upper")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the parts that have a closed form.

CAPACITY_METRICS_SQL = """
WITH d AS (SELECT CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date,
                  CAST(coalesce(sum(bio_age_5_17), 0) + coalesce(sum(bio_age_17_), 0) AS DOUBLE) AS u
           FROM biometric_rows GROUP BY 1)
SELECT date, CAST(round_even(u, 0) AS BIGINT) AS pred_total, CAST(round_even(u * 0.18, 0) AS BIGINT) AS pred_peak_hour,
       u * 0.18 / 3600 AS pred_peak_rps, round_even(u * 0.18 / 3600 * 5, 1) AS est_max_concurrent
FROM d
"""
