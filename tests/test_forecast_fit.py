"""The forecast's solver, its handling of outlying days, and intervals learnt from past errors.

All loads in this file are made up for the tests.
"""

import numpy as np
import pytest

from enumera.operators.forecast import TrendSeasonModel, sparse_minimum
from enumera.plans.forecast import forecast_backtest_job, pincode_load_forecast
from enumera.plans.quality import district_load_forecast

DAYS = np.arange("2021-01-01", "2024-01-01", dtype="datetime64[D]")
T = np.arange(len(DAYS), dtype=float)
SUNDAY = DAYS.astype(int) % 7 == 3


def loads(seed: int, noise: float = 60.0) -> np.ndarray:
    y = (1000 + T) * np.where(SUNDAY, 0.4, 1.0) + 300 * np.cos(2 * np.pi * T / 365.25)
    return y + np.random.default_rng(seed).normal(0, noise, len(T))


@pytest.mark.parametrize("seed", range(20))
def test_sparse_minimum_meets_the_conditions_of_optimality(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 26))
    hinges = np.maximum(np.linspace(0, 1, 80)[:, None] - np.linspace(0, 0.8, size), 0)
    curve = hinges.T @ hinges / 0.01 + 1e-9 * np.eye(size)
    pull, price = hinges.T @ rng.normal(size=80) / 0.01, 10 ** rng.uniform(-1, 3)
    x = sparse_minimum(curve, pull, price, rng.normal(size=size) * rng.integers(0, 2, size), gap=1e-10)
    slope = pull - curve @ x
    assert (np.abs(slope) <= price * (1 + 1e-3)).all() and np.allclose(slope[x != 0], price * np.sign(x[x != 0]), rtol=1e-3)


def test_outage_and_spike_dont_bend_the_forecast():
    clean = loads(1)
    hurt = clean.copy()
    hurt[400:435], hurt[-200:-197] = 10, 20_000
    forecasts = [TrendSeasonModel(0.5).fit(DAYS, y).forecast(120)["yhat"].to_numpy() for y in (clean, hurt)]
    assert np.abs(forecasts[0] - forecasts[1]).mean() < 0.05 * clean.mean()


def test_quiet_sundays_are_no_outliers():
    model = TrendSeasonModel(0.5).fit(DAYS, loads(2, noise=0))
    assert model.settled
    fitted = model.predict_days(model._days(DAYS))["yhat"].to_numpy()
    assert np.abs(fitted - loads(2, noise=0))[SUNDAY].mean() < 150


def test_intervals_hold_what_comes():
    inside = []
    for seed in range(12):
        y = loads(seed, noise=200)
        out = TrendSeasonModel(0.5).calibrate(DAYS[:-90], y[:-90], 90).forecast(90)
        inside.append(((y[-90:] >= out["yhat_lower"]) & (y[-90:] <= out["yhat_upper"])).mean())
    assert 0.7 < np.mean(inside) < 0.95


def test_backtest_intervals_hold_four_fifths_of_the_days(spark, data_root):
    tested = forecast_backtest_job(spark, f"{data_root}/sf0.01").toPandas()
    inside = tested["actual"].between(tested["yhat_lower"], tested["yhat_upper"])
    assert 0.75 <= inside[tested["state"].isna()].mean() <= 0.85 and 0.75 <= inside[tested["state"].notna()].mean() <= 0.85


def test_local_forecasts_stay_near_past_loads(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/biometric_rows.parquet").toPandas()
    rows["load"] = rows["bio_age_5_17"].fillna(0) + rows["bio_age_17_"].fillna(0)
    daily = rows.groupby(["pincode", "date"])["load"].sum()
    highest = daily.groupby("pincode").max()
    local = pincode_load_forecast(spark, small_dir).toPandas()
    assert set(local["pincode"]) == set(highest.index) and (local.groupby("pincode").size() == 28).all()
    assert (local["yhat_lower"] <= local["yhat"]).all() and (local["yhat"] <= local["yhat_upper"]).all()
    assert abs(local["yhat"].mean() / daily.mean() - 1) < 0.5
    district = district_load_forecast(spark, small_dir).toPandas()
    assert (district.groupby(["state", "district"], dropna=False).size() == 90).all() and (district["yhat"] >= 0).all()
    assert (district["yhat_lower"] <= district["yhat"]).all() and (district["yhat"] <= district["yhat_upper"]).all()
