"""Backtests fit only what was known at the cutoff."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from enumera.operators.forecast import backtest, forecast_accuracy

START = dt.date(2023, 1, 1)


def run(spark, later: float) -> pd.DataFrame:
    # Made-up loads: a slope, quiet Sundays, and a factor on the days after the cutoff.
    days = [START + dt.timedelta(days=i) for i in range(700)]
    cutoff = days[599]
    rows = [("A", d, (1000.0 + i) * (0.4 if d.weekday() == 6 else 1) * (later if d > cutoff else 1))
            for i, d in enumerate(days)] + [("B", days[0], 5.0), ("B", days[650], 5.0)]
    series = spark.createDataFrame(rows, "state string, ds date, y double")
    tested = backtest(series, ["state"], F.array(F.lit(cutoff)), 60)
    accuracy = forecast_accuracy(tested, ["state"]).first()
    return tested.orderBy("date").toPandas(), accuracy


def test_later_loads_change_only_what_came(spark):
    tested, accuracy = run(spark, 1.0)
    changed, worse = run(spark, 3.0)
    assert len(tested) == 60 and set(tested.state) == {"A"}  # B has a single day before the cutoff
    assert tested.date.min() == START + dt.timedelta(days=600)
    assert (tested.yhat == changed.yhat).all() and (changed.actual > tested.actual).all()
    assert (tested.yhat_lower <= tested.yhat).all() and (tested.yhat <= tested.yhat_upper).all()
    assert accuracy.mean_absolute_error < 0.05 * tested.actual.mean() < worse.mean_absolute_error
