"""Daily load forecasts and capacity figures.

The model is an additive decomposition in the manner of Taylor and Letham,
"Forecasting at Scale" (2018): a piecewise-linear trend with changepoints in
the first 80% of the history, Fourier terms for yearly (order 10) and weekly
(order 3) seasonality, a Laplace prior on the slope changes (its scale is the
changepoint prior scale) and Gaussian priors elsewhere.  An active-set method
finds the most probable parameters exactly, and days that lie far off the
model, such as outages, lose their weight in the fit.

Intervals are learnt from the model's own past errors: it is fitted again to
the history up to earlier days, and a forecast day's interval is as wide as
the errors were that many days ahead.

Spark reduces the facts to one daily series per key (partial aggregation,
so a hot key costs nothing extra), then each task fits its share of the
series in one pandas pass (:func:`map_sorted_groups`): a series has at most
one point per calendar day, so every group is small whatever the data
volume, and thousands of series fit in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enumera.functions.numbers import round_half_even
from enumera.operators.grouped import map_sorted_groups
from enumera.session import ship_by_value

ship_by_value(__name__)

COVERAGE, Z80 = 0.8, 1.2815515655446004  # part of the days inside an interval, and the normal quantile for it
HUBER, BIWEIGHT = 1.345, 4.685  # deviations from which a day counts less, and from which it counts nothing
LEAST_DEVIATION = 0.05  # the least deviation that sets days aside, as a part of a high day's load
ORIGINS, ORIGIN_STEP = 9, 90  # earlier days from which the model is tested at most, and the days between them
NEARBY, HALF_LIFE = 30, 365.0  # forecast days that share their errors, and days after which an error counts half
YEAR, WEEK = 365.25, 7.0
EPOCH = np.datetime64("1970-01-01", "D")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        arg = 2.0 * math.pi * i * days / period
        cols.append(np.sin(arg))
        cols.append(np.cos(arg))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def sparse_minimum(curve: np.ndarray, pull: np.ndarray, price: float, x: np.ndarray, gap: float = 1e-6) -> np.ndarray:
    """The ``x`` at which ``x'Cx / 2 - p'x + price * sum|x|`` is least, from any start.

    An active-set method: the entries in use are solved for at once, one that
    reaches zero leaves, and the one with the steepest slope joins.  It ends
    when the duality gap is below ``gap``.
    """
    sign = np.sign(x)
    for _ in range(100 * len(x)):
        used = np.flatnonzero(sign)
        best = np.zeros_like(x)
        best[used] = np.linalg.solve(curve[np.ix_(used, used)], pull[used] - price * sign[used])
        turned = used[best[used] * sign[used] <= 0]
        if len(turned):
            # Go as far as the first entry that reaches zero.
            way = x[turned] / np.where(x[turned] == best[turned], 1, x[turned] - best[turned])
            x = x + way.min() * (best - x)
            first = turned[np.argmin(way)]
            x[first] = sign[first] = 0
            continue
        x = best
        slope = pull - curve @ x
        over = slope - np.clip(slope, -price, price)
        if over @ np.linalg.solve(curve, over) / 2 <= gap:
            break
        joins = np.argmax(np.abs(over))
        sign[joins] = np.sign(slope[joins])
    return x


class TrendSeasonModel:
    """Fit and predict one daily series (``ds`` dates, ``y`` values)."""

    def __init__(self, changepoint_prior_scale: float = 0.05, n_changepoints: int = 25,
                 changepoint_range: float = 0.8, yearly: bool | None = None, weekly: bool | None = None,
                 yearly_order: int = 10, weekly_order: int = 3, seasonality_prior_scale: float = 10.0,
                 robust: bool = True, max_iter: int = 100, tol: float = 1e-4):
        self.tau = changepoint_prior_scale
        self.n_changepoints = n_changepoints
        self.changepoint_range = changepoint_range
        self.yearly, self.weekly = yearly, weekly
        self.yearly_order, self.weekly_order = yearly_order, weekly_order
        self.season_scale = seasonality_prior_scale
        self.robust, self.max_iter, self.tol = robust, max_iter, tol
        self.errors = None

    def _days(self, ds) -> np.ndarray:
        return (np.asarray(ds, dtype="datetime64[D]") - EPOCH).astype(float)

    def _season(self, days: np.ndarray) -> np.ndarray:
        parts = []
        if self.use_yearly:
            parts.append(_fourier(days, YEAR, self.yearly_order))
        if self.use_weekly:
            parts.append(_fourier(days, WEEK, self.weekly_order))
        return np.column_stack(parts) if parts else np.zeros((len(days), 0))

    def _design(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.t0) / self.t_span
        hinge = np.maximum(t[:, None] - self.cps[None, :], 0.0)
        return np.column_stack([hinge, t, np.ones_like(t), self._season(days)])

    def fit(self, ds, y) -> "TrendSeasonModel":
        days, y = self._days(ds), np.asarray(y, dtype=float)
        order = np.argsort(days)
        days, y = days[order], y[order]
        n = len(y)
        if n == 0:
            raise ValueError("empty series")
        self.t0, self.last_day = days[0], days[-1]
        span = days[-1] - days[0]
        self.t_span = span if span > 0 else 1.0
        # Unless told otherwise, the model has a term for every ten observed days at most.
        self.use_yearly = self.yearly if self.yearly is not None else span >= 2 * 365 and n >= 20 * self.yearly_order
        self.use_weekly = self.weekly if self.weekly is not None else span >= 14 and n >= 20 * self.weekly_order
        # A few outlying days don't set the scale of a robust fit, on which the priors depend.
        self.y_scale = (float(np.quantile(np.abs(y), 0.95)) if self.robust else 0.0) or float(np.max(np.abs(y))) or 1.0
        hist = int(math.floor(n * self.changepoint_range))
        n_cp = min(self.n_changepoints, n // 10)
        at = np.round(np.linspace(0, max(hist - 1, 0), n_cp + 1)).astype(int)[1:]
        self.cps = (days[at] - self.t0) / self.t_span
        self._solve(self._design(days), y / self.y_scale, n_cp)
        return self

    def _solve(self, X: np.ndarray, y: np.ndarray, n_cp: int) -> None:
        """Set the parameters, the deviation of the residuals and whether the fit has settled.

        Each round fits with the weights and the deviation that the last one
        left.  The deviation settles while far days still count a little; then
        it stays, and days far off lose their weight altogether.
        """
        theta, weight = np.zeros(X.shape[1]), np.ones(len(y))
        deviation, settling = max(float(np.std(y)), 1e-4), True
        for _ in range(self.max_iter):
            new = self._most_probable(X, y, weight, deviation, theta[:n_cp])
            moved = float(np.max(np.abs(X @ (new - theta))))
            theta = new
            off = np.abs(y - X @ theta)
            self.settled = moved < self.tol * deviation
            if settling:
                spread = 1.4826 * float(np.median(off)) if self.robust else math.sqrt(float(np.mean(off**2)))
                spread, before = max(spread, 1e-4), deviation
                deviation = spread
                settling = abs(spread - before) > 0.01 * before
                self.settled &= not self.robust and not settling
            if self.settled:
                break
            if self.robust:
                # On smooth series small misfits, say of a wave that grows, are no outliers.
                far = off / max(deviation, LEAST_DEVIATION)
                weight = np.minimum(1, HUBER / np.maximum(far, HUBER)) if settling else np.maximum(1 - (far / BIWEIGHT) ** 2, 0) ** 2
        self.theta, self.sigma = theta, deviation

    def _most_probable(self, X: np.ndarray, y: np.ndarray, weight: np.ndarray, deviation: float, bends: np.ndarray) -> np.ndarray:
        """The most probable parameters: the slope changes by themselves, then all others, which follow from them."""
        n_cp = len(bends)
        weighted = X.T * (weight / deviation**2)
        A, b = weighted @ X, weighted @ y
        prior = np.full(X.shape[1] - n_cp, 1.0 / self.season_scale**2)
        prior[:2] = 1.0 / 25.0
        rest = A[n_cp:, n_cp:] + np.diag(prior)
        follow = np.linalg.solve(rest, np.column_stack([b[n_cp:], A[n_cp:, :n_cp]]))
        if n_cp:
            curve = A[:n_cp, :n_cp] - A[:n_cp, n_cp:] @ follow[:, 1:]
            curve[np.diag_indices(n_cp)] += 1e-9 * np.trace(curve) + 1e-9
            bends = sparse_minimum(curve, b[:n_cp] - A[:n_cp, n_cp:] @ follow[:, 0], 1.0 / self.tau, bends)
        return np.concatenate([bends, follow[:, 0] - follow[:, 1:] @ bends])

    def _trend_variance(self, days: np.ndarray) -> np.ndarray:
        """How far the trend may have turned by each day after the history.

        Slopes are taken to change as often as in the history and by as much
        (Laplace distributed), each change acting from its day on.
        """
        if not len(self.cps):
            return np.zeros(len(days))
        ahead = np.maximum(days - self.last_day, 0.0) / self.t_span
        size = float(np.mean(np.abs(self.theta[:len(self.cps)])))
        return len(self.cps) * 2 * size**2 * ahead**3 / 3

    def predict_days(self, days: np.ndarray) -> pd.DataFrame:
        X = self._design(days)
        yhat = (X @ self.theta) * self.y_scale
        half = Z80 * self.y_scale * np.sqrt(self.sigma**2 + self._trend_variance(days))
        return pd.DataFrame({"yhat": yhat, "yhat_lower": yhat - half, "yhat_upper": yhat + half})

    def calibrate(self, ds, y, horizon: int, origins: int = ORIGINS) -> "TrendSeasonModel":
        """Fit to all days, and learn the intervals from forecasts that start :data:`ORIGIN_STEP` days apart in the past.

        An origin needs twice the horizon behind it.  Without
        any, the intervals follow from the residuals and the trend's turns.
        """
        days, y = self._days(ds), np.asarray(y, dtype=float)
        last, ahead, errors, age = days.max(), [], [], []
        for start in last - ORIGIN_STEP * np.arange(1, origins + 1):
            if start - days.min() < 2 * horizon:
                break
            past, next_ = days <= start, (days > start) & (days <= start + horizon)
            self.fit(ds[past], y[past])
            ahead.append(days[next_] - start)
            errors.append(np.abs(y[next_] - np.maximum(self.predict_days(days[next_])["yhat"].to_numpy(), 0)))
            age.append(np.full(next_.sum(), last - start))
        self.fit(ds, y)
        if sum(map(len, errors)):
            self.errors = tuple(map(np.concatenate, (ahead, errors, age)))
        return self

    def _learnt_half(self, lead: np.ndarray) -> np.ndarray:
        """The size that 80% of the errors so many days ahead stayed below; near days and recent errors count most."""
        ahead, errors, age = self.errors
        order = np.argsort(errors)
        count = np.maximum(1 - np.abs(ahead[order] - np.minimum(lead, ahead.max())[:, None]) / NEARBY, 1e-9) * 0.5 ** (age[order] / HALF_LIFE)
        below = np.cumsum(count, axis=1)
        return errors[order][(below < COVERAGE * below[:, -1:]).sum(axis=1)]

    def forecast(self, horizon: int | None = None, until=None) -> pd.DataFrame:
        """Days after the last observed one: ``horizon`` of them, or up to ``until``."""
        if until is not None:
            end = (np.datetime64(str(until), "D") - EPOCH).astype(float)
            horizon = int(end - self.last_day)
        horizon = max(int(horizon or 0), 0)
        days = self.last_day + np.arange(1, horizon + 1, dtype=float)
        out = self.predict_days(days)
        if self.errors is not None and horizon:
            half = self._learnt_half(days - self.last_day)
            out["yhat_lower"], out["yhat_upper"] = out["yhat"] - half, out["yhat"] + half
        out.insert(0, "date", (EPOCH + days.astype("int64")).astype("datetime64[D]"))
        return out


def forecast_series(series: DataFrame, keys: list[str], horizon: int | None = 180, until=None,
                    changepoint_prior_scale: float = 0.05, yearly: bool | None = None,
                    weekly: bool | None = None, after: str | None = None, robust: bool = True,
                    origins: int = ORIGINS) -> DataFrame:
    """Fit one model per ``keys`` group of (keys..., ds, y) and forecast.

    The horizon starts after the group's last day, or after the date in the
    key column ``after`` if it is given.  Intervals come from up to ``origins``
    earlier forecasts of the same length.  ``robust`` sets outlying days aside;
    it suits totals, but not small counts, where few large days carry the load.
    Returns (keys..., date, yhat, yhat_lower, yhat_upper), unclipped.
    """
    key_cols = list(keys) or ["_series"]
    frame = series if keys else series.withColumn("_series", F.lit(0))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema.fields if f.name in key_cols)
    schema = f"{fields}, date date, yhat double, yhat_lower double, yhat_upper double"
    cps, horizon_, until_, yearly_, weekly_ = changepoint_prior_scale, horizon, until, yearly, weekly

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["ds", "y"])
        if pdf.empty:
            return pd.DataFrame(columns=[*key_cols, "date", "yhat", "yhat_lower", "yhat_upper"])
        model = TrendSeasonModel(changepoint_prior_scale=cps, yearly=yearly_, weekly=weekly_, robust=robust)
        model.calibrate(pdf["ds"].to_numpy().astype("int64").astype("datetime64[D]"), pdf["y"].to_numpy(), horizon_ or 0, origins if horizon_ else 0)
        if after:
            start = np.datetime64(pdf[after].iloc[0], "D")
            out = model.forecast(until=start + horizon_)
            out = out[out["date"] > start]
        else:
            out = model.forecast(horizon=horizon_, until=until_)
        cols = {k: [pdf[k].iloc[0]] * len(out) for k in key_cols}
        cols.update({c: out[c].to_numpy() for c in ("date", "yhat", "yhat_lower", "yhat_upper")})
        return pd.DataFrame(cols)

    # One task per core pair, each fitting its share of the series in one
    # pandas pass; a series never spans two tasks.
    parts = max(int(frame.sparkSession.sparkContext.defaultParallelism) * 2, 1) if keys else 1
    # Days travel as day numbers (days since 1970-01-01), not date objects.
    days = frame.select(*key_cols, F.unix_date(F.col("ds").cast("date")).alias("ds"), "y")
    result = map_sorted_groups(days, key_cols, fit_group, schema, parts, order=["ds"])
    return result if keys else result.drop("_series")


def backtest(series: DataFrame, keys: list[str], cutoffs: Column, horizon: int, **model) -> DataFrame:
    """Forecasts from the days up to each cutoff, beside what the days after it brought.

    ``cutoffs`` is an array of dates.  A series with fewer than two days up to
    a cutoff has no rows for it, nor has a day on which the series has none.
    """
    groups = [*keys, "cutoff"]
    # One row per day and cutoff: bounded by the calendar, whatever the data volume.
    past = (series.withColumn("_cutoffs", cutoffs).select(*keys, "ds", "y", F.explode("_cutoffs").alias("cutoff"))
            .filter(F.col("ds") <= F.col("cutoff"))
            .withColumn("_days", F.count(F.lit(1)).over(Window.partitionBy(*groups))).filter("_days >= 2"))
    forecast = forecast_series(past, groups, horizon=horizon, after="cutoff", **model)
    came = series.select(*keys, F.col("ds").alias("date"), F.col("y").cast("long").alias("actual"))
    bounds = [F.greatest(F.col(c), F.lit(0.0)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")]
    return forecast.join(came, [*keys, "date"]).select(*groups, "date", "actual", *bounds)


def forecast_accuracy(tested: DataFrame, keys: list[str]) -> DataFrame:
    """Mean absolute error and share of days inside the interval, per series and cutoff."""
    inside = F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return tested.groupBy(*keys, "cutoff").agg(F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mean_absolute_error"),
                                               F.avg(inside.cast("double")).alias("inside_interval"))


PEAK_HOUR_SHARE = 0.18     # share of a day's load that falls in its busiest hour
SECONDS_PER_HOUR = 3600.0
SESSION_SECONDS = 5.0      # mean time a request holds a session


def capacity_metrics(df: DataFrame, value: str = "u", peak_hour_share: float = PEAK_HOUR_SHARE,
                     session_seconds: float = SESSION_SECONDS) -> DataFrame:
    """Peak hour, request rate and concurrency from daily load ``value``.

    Rounding (half-even) is applied last, to unrounded values.
    """
    u = F.col(value).cast("double")
    rps = u * peak_hour_share / SECONDS_PER_HOUR
    return df.withColumns({
        "pred_total": round_half_even(u).cast("long"),
        "pred_peak_hour": round_half_even(u * peak_hour_share).cast("long"),
        "pred_peak_rps": rps,
        "est_max_concurrent": round_half_even(rps * session_seconds, 1),
    })


def capacity_table(forecast: DataFrame) -> DataFrame:
    """Clip the forecast at 0 and add the capacity columns."""
    clipped = forecast.select(
        "date",
        F.greatest(F.col("yhat"), F.lit(0.0)).alias("u"),
        F.greatest(F.col("yhat_lower"), F.lit(0.0)).alias("yhat_lower"),
        F.greatest(F.col("yhat_upper"), F.lit(0.0)).alias("yhat_upper"))
    out = capacity_metrics(clipped)
    return out.select("date", "pred_total", "yhat_lower", "yhat_upper", "pred_peak_hour", "pred_peak_rps",
                      "est_max_concurrent")


def peak_load_days(capacity: DataFrame, n: int = 10) -> DataFrame:
    from enumera.operators.ranking import top_n
    best = top_n(capacity, [F.col("est_max_concurrent").desc(), F.col("date").asc()], n)
    return best.select("date", "pred_total", "pred_peak_hour", "est_max_concurrent", "rank")


def peak_of(forecast: DataFrame) -> DataFrame:
    """The largest unclipped forecast and its day (earliest on a tie); no row if empty."""
    best = forecast.agg(F.min(F.struct((-F.col("yhat")).alias("k"), F.col("date").alias("d"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(F.col("b.d").alias("peak_date"), (-F.col("b.k")).alias("peak"))


def allocate_peak_load(shares: DataFrame, peak: DataFrame) -> DataFrame:
    """``round_half_even(share * peak)`` per locality; parts need not add up to the peak."""
    peak_value = peak.select("peak").scalar()
    return shares.select("district", "pincode",
                         round_half_even(F.col("share") * peak_value).cast("long").alias("future_biometric_load"))
