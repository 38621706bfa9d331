"""Splits a forecast of the nation's daily load over its districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["state", "district"]
#: Days after which a past day counts half: a district that gains on the others gets more than its mean share.
HALF_LIFE = 365.0


def faded(load: Column, date: Column, last: Column, half_life: float = HALF_LIFE) -> Column:
    """``load`` with the weight that its day still has on the day ``last``."""
    return load * F.pow(F.lit(0.5), F.datediff(last, date) / half_life)


def split_load(past: DataFrame, forecast: DataFrame) -> DataFrame:
    """Every district's part of each forecast day, which together make the whole.

    ``past`` has a (state, district, load) row or several per district, with
    faded loads, and ``forecast`` one (date, national_load) row per day.  Null
    names are districts of their own.  Without any past load all districts get
    the same.
    """
    loads = past.groupBy(*PLACE).agg(F.sum("load").alias("load"))
    total = loads.agg(F.struct(F.sum("load").alias("load"), F.count("*").alias("places"))).scalar()
    share = F.when(total["load"] > 0, F.col("load") / total["load"]).otherwise(1 / total["places"])
    shares = loads.select(*PLACE, share.alias("share")).withColumn("state_share", F.sum("share").over(Window.partitionBy("state")))
    days = forecast.agg(F.collect_list(F.struct("date", "national_load"))).scalar()
    return shares.withColumn("day", F.explode(days)).select(
        *PLACE, "day.date", (F.col("share") * F.col("day.national_load")).alias("load"),
        (F.col("state_share") * F.col("day.national_load")).alias("state_load"), "day.national_load")
