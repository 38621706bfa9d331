import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from enumera.operators.anomaly import average_path_length, detect_anomalies, grow_tree
from enumera.operators.forecast import TrendSeasonModel, forecast_series


def synthetic_series(days=3 * 365, seed=0, drop_months=()):
    rng = np.random.default_rng(seed)
    ds = pd.date_range("2021-01-01", periods=days, freq="D")
    t = np.arange(days, dtype=float)
    trend = 1000 + 2.0 * t - 1.5 * np.maximum(t - 600, 0)
    weekly = 80 * np.sin(2 * np.pi * t / 7)
    yearly = 200 * np.cos(2 * np.pi * t / 365.25)
    y = trend + weekly + yearly + rng.normal(0, 10, days)
    keep = ~ds.month.isin(list(drop_months))
    return ds[keep], y[keep], (trend + weekly + yearly)[keep]


def test_model_recovers_trend_and_seasonality():
    ds, y, truth = synthetic_series()
    model = TrendSeasonModel(changepoint_prior_scale=0.5).fit(ds.values, y)
    fitted = model.predict_days(model._days(ds.values))["yhat"].to_numpy()
    assert np.sqrt(np.mean((fitted - truth) ** 2)) < 25
    future = model.forecast(horizon=60)
    t = np.arange(len(ds), len(ds) + 60, dtype=float)
    expected = 1000 + 2.0 * t - 1.5 * (t - 600) + 80 * np.sin(2 * np.pi * t / 7) + 200 * np.cos(2 * np.pi * t / 365.25)
    assert np.mean(np.abs(future["yhat"].to_numpy() - expected)) < 60
    assert (future["yhat_lower"] <= future["yhat"]).all() and (future["yhat"] <= future["yhat_upper"]).all()
    assert len(future) == 60 and future["date"].iloc[0] == np.datetime64(ds[-1].date() + dt.timedelta(days=1))


def test_model_handles_gaps_constants_and_single_points():
    ds, y, _ = synthetic_series(drop_months=(1, 2, 8))
    gap = TrendSeasonModel(changepoint_prior_scale=0.001).fit(ds.values, y).forecast(horizon=30)
    assert np.isfinite(gap["yhat"]).all()
    flat = TrendSeasonModel().fit(pd.date_range("2024-01-01", periods=50).values, np.full(50, 7.0)).forecast(horizon=5)
    assert np.allclose(flat["yhat"], 7.0, atol=1e-6)
    one = TrendSeasonModel().fit(np.array(["2024-01-01"], dtype="datetime64[D]"), np.array([3.0])).forecast(horizon=3)
    assert np.allclose(one["yhat"], 3.0)
    falling = TrendSeasonModel(changepoint_prior_scale=0.5).fit(pd.date_range("2024-01-01", periods=100).values,
                                                                 100.0 - 2.0 * np.arange(100)).forecast(horizon=10)
    assert falling["yhat"].iloc[-1] < 0


def test_forecast_series_fits_each_key(spark):
    ds, y, _ = synthetic_series(days=400)
    rows = [(k, d.date(), float(v * (1 + i))) for i, k in enumerate(["a", "b"]) for d, v in zip(ds, y)]
    series = spark.createDataFrame(rows, "key string, ds date, y double")
    out = forecast_series(series, ["key"], horizon=14, changepoint_prior_scale=0.5)
    counts = {r.key: r["count"] for r in out.groupBy("key").count().collect()}
    assert counts == {"a": 14, "b": 14}
    until = forecast_series(series.filter(F.col("key") == "a"), [], horizon=None, until="2021-01-01")
    assert until.count() == 0


def test_isolation_tree_leaves_cover_the_line():
    rng = np.random.default_rng(1)
    leaves = grow_tree(rng.uniform(0, 1, 256), 8, rng)
    uppers = [u for u, _ in leaves]
    assert uppers == sorted(uppers) and math.isinf(uppers[-1])
    assert average_path_length(256) == pytest.approx(10.2448, abs=1e-3)


def test_planted_outliers_score_highest(spark):
    rng = np.random.default_rng(3)
    rows = [(f"{100000 + i}", float(r)) for i, r in enumerate(rng.uniform(0.1, 0.3, 2000))]
    rows += [("999998", 50.0), ("999999", 7e9)]
    df = spark.createDataFrame(rows, "pincode string, dependency_ratio double")
    for parts in (1, 6):
        flagged = detect_anomalies(df.repartition(parts), contamination=0.001).collect()
        # 2002 points: the 0.999 quantile lies between the third and second highest score.
        assert {"999998", "999999"} <= {r.pincode for r in flagged} and len(flagged) <= 3
        assert all(r.anomaly_flag == -1 for r in flagged)
    many = detect_anomalies(df, contamination=0.05).count()
    assert 90 <= many <= 110
