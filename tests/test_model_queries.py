"""Queries without reference SQL: held-out accuracy, rank bounds and laws."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from enumera.operators.forecast import TrendSeasonModel
from enumera.plans import biometric, demographic, forecast


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_forecast_beats_a_flat_baseline_on_held_out_days(spark, mid_dir):
    daily = biometric.daily_biometric(spark, mid_dir).orderBy("date").toPandas()
    daily["date"] = pd.to_datetime(daily["date"])
    cut = pd.Timestamp("2025-09-01")
    train, test = daily[daily.date < cut], daily[(daily.date >= cut) & (daily.date < cut + pd.Timedelta(days=60))]
    model = TrendSeasonModel(changepoint_prior_scale=0.5).fit(train.date.values, train.total.values.astype(float))
    days = model._days(test.date.values)
    pred = model.predict_days(days)["yhat"].to_numpy()
    flat = np.full(len(test), train.total.tail(28).mean())
    err_model = np.mean(np.abs(pred - test.total.values))
    err_flat = np.mean(np.abs(flat - test.total.values))
    assert err_model < err_flat


def test_capacity_job_laws(spark, mid_dir):
    cap = forecast.capacity_forecast(spark, mid_dir).toPandas()
    assert len(cap) == 180 and cap.date.is_unique
    assert (cap.yhat_lower <= cap.pred_total + 0.5).all() and (cap.pred_total - 0.5 <= cap.yhat_upper).all()
    assert (cap[["pred_total", "yhat_lower", "yhat_upper", "pred_peak_hour", "pred_peak_rps"]] >= 0).all().all()
    top = forecast.peak_load_days(spark, mid_dir).toPandas()
    assert top.est_max_concurrent.max() == cap.est_max_concurrent.max() and list(top["rank"]) == list(range(1, 11))


def test_allocation_and_peak_agree(spark, mid_dir):
    alloc = forecast.allocation_consistency(spark, mid_dir)
    assert alloc.filter(F.col("future_biometric_load") != F.col("expected")).count() == 0
    shares = biometric.load_share(spark, mid_dir).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
    peak = forecast.peak_future_load(spark, mid_dir).first()
    assert peak.peak_date.isoformat() <= forecast.FUTURE_UNTIL
    assert forecast.peak_future_load(spark, mid_dir, until="2020-01-01").count() == 0


def test_anomaly_locations_and_counts_follow_the_flags(spark, mid_dir):
    flags = demographic.detect_anomalies(spark, mid_dir, contamination=0.02)
    pins = {r.pincode for r in flags.collect()}
    assert 0 < len(pins) <= 0.02 * demographic.pincode_features(spark, mid_dir).count() + 1
    located = demographic.anomaly_locations(spark, mid_dir, contamination=0.02).toPandas()
    assert set(located.pincode) == pins
    counts = demographic.anomaly_district_counts(spark, mid_dir, contamination=0.02, n=1000).toPandas()
    assert counts.anomalies.sum() == located.dropna(subset=["state", "district"]).shape[0]
