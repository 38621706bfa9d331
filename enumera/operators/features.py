"""Row features of the demographic table and calendar/place labels.

``adult_change`` is the change of adult updates from the previous row of the
same pincode, in date order (undated rows last, then ``row_id``); the first
row of a pincode gets 0.  It is the proxy of adult migration that the
migration and stress reports average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.functions.numbers import EPS
from enumera.operators.windows import day_number_nulls_last, day_of_number, ordered_lag

CHILD, ADULT = "demo_age_5_17", "demo_age_17_"


def row_total(df: DataFrame, cols, name: str) -> DataFrame:
    """Sum of the band columns, null if any band is null."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return df.withColumn(name, total)


def dependency_ratio(df: DataFrame, child: str = CHILD, adult: str = ADULT) -> DataFrame:
    """``child / (adult + 1e-9)`` per row."""
    return df.withColumn("dependency_ratio", F.col(child) / (F.col(adult) + F.lit(EPS)))


def child_share(df: DataFrame, child: str = CHILD) -> DataFrame:
    """``child / (total_population_proxy + 1e-9)`` per row."""
    return df.withColumn("child_share", F.col(child) / (F.col("total_population_proxy") + F.lit(EPS)))


def _lag_by_date(df: DataFrame, value: str, out: str, bucket_width: int) -> DataFrame:
    """Add ``out`` = ``value`` of the pincode's previous row; rows are shuffled with the day's number as their date."""
    numbered = df.withColumn("date", day_number_nulls_last("date"))
    lagged = ordered_lag(numbered, "pincode", "date", "row_id", value, out, bucket_width)
    return lagged.withColumn("date", day_of_number("date"))


def migration_proxy(df: DataFrame, adult: str = ADULT, fill_first: float | None = 0.0,
                    bucket_width: int = 1 << 20) -> DataFrame:
    """``adult_change`` = adult minus the previous row's, per pincode by date.

    ``fill_first=None`` leaves the first row of each pincode null.
    """
    lagged = _lag_by_date(df, adult, "_prev_adult", bucket_width)
    change = F.col(adult) - F.col("_prev_adult")
    if fill_first is not None:
        change = F.coalesce(change, F.lit(float(fill_first)))
    return lagged.withColumn("adult_change", change).drop("_prev_adult")


def migration_shock(df: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """``shock`` = ``adult_change`` minus the previous row's; null on the first row."""
    lagged = _lag_by_date(df, "adult_change", "_prev_change", bucket_width)
    return lagged.withColumn("shock", F.col("adult_change") - F.col("_prev_change")).drop("_prev_change")


FEATURE_COLUMNS = ["dependency_ratio", "adult_change", "total_population_proxy", "child_share"]


def engineer_features(df: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Append dependency_ratio, adult_change, total_population_proxy, child_share."""
    base_cols = df.columns
    out = (df.transform(dependency_ratio)
             .transform(lambda d: migration_proxy(d, bucket_width=bucket_width))
             .transform(lambda d: row_total(d, [CHILD, ADULT], "total_population_proxy"))
             .transform(child_share))
    return out.select(*base_cols, *FEATURE_COLUMNS)


def place_labels(df: DataFrame) -> DataFrame:
    """``district (pincode)`` as ``spot_label`` and ``district, state`` as ``place``."""
    return df.withColumns({
        "spot_label": F.concat(F.col("district"), F.lit(" ("), F.col("pincode"), F.lit(")")),
        "place": F.concat_ws(", ", F.col("district"), F.col("state")),
    })
