"""Enrolment operators: typing, calendar totals, rankings, service status,
spread of pincode totals, and the district-level trend line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enumera.functions.dates import parse_mixed_strict, weekday_name, weekday_order
from enumera.functions.text import pincode_order
from enumera.operators.profile import exact_quantiles
from enumera.operators.ranking import rank_all, top_n

AGES = ["age_0_5", "age_5_17", "age_18_greater"]
TYPED_COLUMNS = ["row_id", "source_file", "date", "state", "district", "pincode", *AGES]


def _strict_int(c: str):
    col = F.col(c)
    return F.when(col.isNull(), F.raise_error(F.lit(f"null count in {c}"))).otherwise(col.cast("int"))


def enrolment_to_typed(df: DataFrame, dayfirst: bool = True) -> DataFrame:
    """Parse mixed-form dates and narrow the counts to int; bad values fail the job."""
    out = df.withColumns({"date": parse_mixed_strict(F.col("date"), dayfirst),
                          **{c: _strict_int(c) for c in AGES}})
    return out.select(*[c for c in TYPED_COLUMNS if c in out.columns])


def _band_sums():
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in AGES]


def age_bands_long(df: DataFrame, ids: list[str], value_name: str) -> DataFrame:
    """Age band columns become ``age_group`` and ``value_name`` rows."""
    return df.unpivot(ids, AGES, "age_group", value_name)


def daily_enrolment(typed: DataFrame) -> DataFrame:
    """Sum of each band per date, in long form (date, age_group, enrolments)."""
    daily = typed.groupBy("date").agg(*_band_sums())
    return age_bands_long(daily, ["date"], "enrolments")


def weekday_enrolment(typed: DataFrame) -> DataFrame:
    """Mean of each band over the rows of each weekday, Monday first."""
    keyed = typed.select(weekday_name("date").alias("weekday"), weekday_order("date").alias("weekday_order"), *AGES)
    means = keyed.groupBy("weekday", "weekday_order").agg(*[F.avg(c).alias(c) for c in AGES])
    return age_bands_long(means, ["weekday", "weekday_order"], "mean_enrolments")


def filter_month(df: DataFrame, month: int = 9) -> DataFrame:
    """Rows of that calendar month in any year."""
    return df.filter(F.month("date") == F.lit(int(month)))


def state_month_summary(typed: DataFrame, month: int = 9) -> DataFrame:
    """Band sums per state for the month, ranked by the sum of the three."""
    agg = filter_month(typed, month).dropna(subset=["state"]).groupBy("state").agg(*_band_sums())
    total = F.col("age_0_5") + F.col("age_5_17") + F.col("age_18_greater")
    return rank_all(agg, [total.desc(), F.col("state").asc()])


def district_month_summary(typed: DataFrame, month: int = 9, state: str | None = None) -> DataFrame:
    """Band sums and total_enrollment per district for the month."""
    rows = filter_month(typed, month)
    if state is not None:
        rows = rows.filter(F.col("state") == F.lit(state))
    agg = rows.dropna(subset=["district"]).groupBy("district").agg(*_band_sums())
    return agg.withColumn("total_enrollment", F.col("age_0_5") + F.col("age_5_17") + F.col("age_18_greater"))


def pincode_totals(typed: DataFrame) -> DataFrame:
    """Sum of the three bands per (state, pincode)."""
    total = F.col("age_0_5") + F.col("age_5_17") + F.col("age_18_greater")
    return (typed.dropna(subset=["state", "pincode"]).groupBy("state", "pincode")
            .agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("total")))


def pincode_variability(totals: DataFrame) -> DataFrame:
    """Box-plot statistics of the pincode totals of each state.

    Quartiles are exact and linearly interpolated; whiskers are the furthest
    totals within 1.5 IQR of the quartiles.  One aggregate gives the
    quartiles, a second (after a join on state) the whiskers and outliers.
    """
    q = (totals.groupBy("state")
         .agg(F.percentile(F.col("total"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
              F.count(F.lit(1)).alias("pincodes"))
         .select("state", "pincodes", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("total") >= lo) & (F.col("total") <= hi)
    joined = totals.join(q, "state")
    stats = joined.groupBy("state", "pincodes", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("total"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("total"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return stats.select("state", "pincodes", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def pincode_total_quantile(totals: DataFrame, q: float = 0.95) -> DataFrame:
    """Global linearly interpolated quantile of the pincode totals; null without any."""
    found = exact_quantiles(totals.select(F.lit(0).alias("all"), "total"), "all", "total", (q,))
    return found.agg(F.max("q0").alias("quantile"))


def filter_place_month(df: DataFrame, state: str, district: str, month: int = 9) -> DataFrame:
    """Exact, case-sensitive place and a calendar month of any year."""
    return filter_month(df, month).filter((F.col("state") == F.lit(state)) & (F.col("district") == F.lit(district)))


def filter_place_ci(df: DataFrame, state: str, district: str) -> DataFrame:
    """Place compared case-insensitively with the row text, without trimming."""
    return df.filter((F.lower("state") == F.lit(state.lower())) & (F.lower("district") == F.lit(district.lower())))


def pincode_enrolment(typed: DataFrame, state: str, district: str, month: int = 9) -> DataFrame:
    """Sum of age_5_17 per pincode of one district in one month, as ``enrollment``."""
    return (filter_place_month(typed, state, district, month).dropna(subset=["pincode"]).groupBy("pincode")
            .agg(F.coalesce(F.sum("age_5_17"), F.lit(0)).cast("long").alias("enrollment")))


def service_thresholds(stats: DataFrame, keys=("state", "district")) -> DataFrame:
    """Per group of pincode enrollments: mu, sample sigma and the two thresholds."""
    agg = stats.groupBy(*keys).agg(F.avg("enrollment").alias("mu"), F.stddev_samp("enrollment").alias("sigma"))
    return agg.withColumns({
        "low_thresh": F.when(F.col("sigma").isNull(), F.lit(0.0))
                       .otherwise(F.greatest(F.lit(0.0), F.col("mu") - F.col("sigma"))),
        "high_thresh": F.col("mu") + 2 * F.col("sigma"),
    })


def service_status(typed: DataFrame, month: int = 9) -> DataFrame:
    """Under-, over- or normally served pincodes of every district in a month.

    enrollment = sum of age_5_17 per (state, district, pincode); mu and the
    sample deviation sigma over the district's pincodes; low = max(0, mu -
    sigma) (0 without sigma), high = mu + 2 sigma.  The district statistics
    are a window over the aggregated pincode table, whose partitions hold one
    district's pincodes each.
    """
    keys = ["state", "district", "pincode"]
    agg = (filter_month(typed, month).dropna(subset=keys).groupBy(*keys)
           .agg(F.coalesce(F.sum("age_5_17"), F.lit(0)).cast("long").alias("enrollment")))
    w = Window.partitionBy("state", "district")
    stats = agg.withColumns({"mu": F.avg("enrollment").over(w),
                             "sigma": F.stddev_samp("enrollment").over(w)})
    stats = stats.withColumns({
        "low_thresh": F.when(F.col("sigma").isNull(), F.lit(0.0))
                       .otherwise(F.greatest(F.lit(0.0), F.col("mu") - F.col("sigma"))),
        "high_thresh": F.col("mu") + 2 * F.col("sigma"),
    })
    status = (F.when(F.col("enrollment") < F.col("low_thresh"), "Underserved")
               .when(F.col("enrollment") > F.col("high_thresh"), "Overserved")
               .otherwise("Normal"))
    return stats.withColumn("status", status).select(
        "state", "district", "pincode", "enrollment", "mu", "sigma", "low_thresh", "high_thresh", "status")


def service_status_trend(typed: DataFrame) -> DataFrame:
    """Service status of every pincode in every year-month.

    As :func:`service_status`, but with the month as part of the key: the
    thresholds of a district are recomputed each month over the pincodes
    that have rows in it, so a locality that stays under-served shows up
    month after month.
    """
    from enumera.functions.dates import year_month

    keys = ["state", "district", "month", "pincode"]
    rows = typed.withColumn("month", year_month("date")).dropna(subset=keys)
    agg = rows.groupBy(*keys).agg(F.coalesce(F.sum("age_5_17"), F.lit(0)).cast("long").alias("enrollment"))
    w = Window.partitionBy("state", "district", "month")
    stats = agg.withColumns({"mu": F.avg("enrollment").over(w), "sigma": F.stddev_samp("enrollment").over(w)})
    low = F.when(F.col("sigma").isNull(), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.col("mu") - F.col("sigma")))
    high = F.col("mu") + 2 * F.col("sigma")
    status = (F.when(F.col("enrollment") < low, "Underserved").when(F.col("enrollment") > high, "Overserved")
               .otherwise("Normal"))
    return stats.select(*keys, "enrollment", "mu", "sigma", status.alias("status"))


def chronic_underservice(trend: DataFrame, months: int = 12, min_months: int = 3) -> DataFrame:
    """Pincodes Underserved in at least ``min_months`` of the last ``months``
    months of the data (the latest month is a scalar subquery)."""
    index = F.year(F.to_date(F.concat(F.col("month"), F.lit("-01")))) * 12 \
        + F.month(F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    rows = trend.withColumn("_m", index)
    latest = rows.agg(F.max("_m")).scalar()
    recent = rows.filter(F.col("_m") > latest - F.lit(months))
    agg = recent.groupBy("state", "district", "pincode").agg(
        F.count_if(F.col("status") == "Underserved").alias("underserved_months"),
        F.count(F.lit(1)).alias("months_with_rows"))
    return agg.filter(F.col("underserved_months") >= F.lit(min_months))


def service_exceptions(status: DataFrame) -> DataFrame:
    """Pincodes whose status is not Normal."""
    return status.filter(F.col("status") != "Normal")


def childcare_demand(typed: DataFrame, state: str, district: str, n: int = 30) -> DataFrame:
    """Top pincodes of a district (names compared case-insensitively) by age_0_5."""
    rows = filter_place_ci(typed, state, district)
    agg = (rows.dropna(subset=["pincode"]).groupBy("pincode")
           .agg(F.coalesce(F.sum("age_0_5"), F.lit(0)).cast("long").alias("age_0_5")))
    return top_n(agg, [F.col("age_0_5").desc(), *pincode_order()], n)


def age_correlation(summary: DataFrame) -> DataFrame:
    """Pearson r of age_0_5 and age_5_17 across districts; null if undefined."""
    x, y = F.col("age_0_5").cast("double"), F.col("age_5_17").cast("double")
    return summary.agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"),
        F.count(F.lit(1)).alias("districts"))


def _fit(summary: DataFrame) -> DataFrame:
    x, y = F.col("age_0_5").cast("double"), F.col("age_5_17").cast("double")
    slope = F.try_divide(F.covar_samp(x, y), F.var_samp(x))
    return summary.agg(slope.alias("slope"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")).select(
        "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"))


def age_trendline(summary: DataFrame) -> DataFrame:
    """Least-squares line of age_5_17 on age_0_5, with each district's fitted value.

    The fit is a one-row aggregate used as a scalar subquery.
    """
    fit = _fit(summary).select(F.struct("slope", "intercept")).scalar()
    out = summary.select("district", "age_0_5", "age_5_17",
                         fit.getField("slope").alias("slope"), fit.getField("intercept").alias("intercept"))
    return out.withColumn("fitted", F.col("slope") * F.col("age_0_5") + F.col("intercept"))


def residual_outliers(trend: DataFrame, n: int = 5) -> DataFrame:
    """Districts with the largest |age_5_17 - fitted|; empty if the fit is null."""
    res = trend.filter(F.col("fitted").isNotNull()).withColumn(
        "abs_residual", F.abs(F.col("age_5_17") - F.col("fitted")))
    best = top_n(res, [F.col("abs_residual").desc(), F.col("district").asc()], n)
    return best.select("district", "age_0_5", "age_5_17", "fitted", "abs_residual", "rank")


def place_catalog(df: DataFrame) -> DataFrame:
    """Distinct (state, district) pairs with the state's number of districts."""
    pairs = df.select("state", "district").dropna().distinct()
    counts = pairs.groupBy("state").agg(F.count(F.lit(1)).alias("district_count"))
    return pairs.join(counts, "state").select("state", "district", "district_count")
