"""How districts report over time: growth free of seasons, and days without any row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enumera.operators.rollup import MEASURES

PLACE = ["state", "district"]
RATIOS = {"enrolments": "enrolment_ratio", "demographic_updates": "demographic_ratio", "biometric_updates": "biometric_ratio"}
YEAR = 12


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def activity_trend(months: DataFrame) -> DataFrame:
    """Twelve-month sums of every measure per district and month, and their ratio to those of a year earlier.

    ``months`` has one row per (state, district, month).  A month without a
    row counts as 0.  The first sums are those of the twelfth month that any
    district has; a ratio is null for the first year of sums and after a year
    of zeros.  A district is completed to one row per calendar month, so no
    window holds more rows than there are months.
    """
    rows = months.select(*PLACE, _month_number(F.col("month")).alias("at"), *MEASURES)
    span = rows.agg(F.sequence(F.min("at"), F.max("at")).alias("all")).scalar()
    empty = rows.select(*PLACE).distinct().select(*PLACE, F.explode(span).alias("at"), *[F.lit(0).cast(t).alias(m) for m, t in MEASURES.items()])
    full = rows.unionByName(empty).groupBy(*PLACE, "at").agg(*[F.sum(m).alias(m) for m in MEASURES])
    by_month = Window.partitionBy(*PLACE).orderBy("at")
    year = by_month.rowsBetween(1 - YEAR, 0)
    sums = full.select(*PLACE, "at", F.row_number().over(by_month).alias("nth"), *[F.sum(m).over(year).alias(m) for m in MEASURES]).where(F.col("nth") >= YEAR)
    ratios = [F.try_divide(F.col(m).cast("double"), F.lag(m, YEAR).over(by_month)).alias(r) for m, r in RATIOS.items()]
    month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    return sums.select(*PLACE, month.alias("month"), *[F.col(m).cast(t).alias(m) for m, t in MEASURES.items()], *ratios)


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a district sent a registry nothing.

    ``days`` has the (registry, state, district, date) of all rows; repeats
    don't matter.  A registry's period runs from its first date to its last
    one.  ``silent_share`` tells how much of the registry was silent as well:
    the mean, over the run's days, of the share of its districts without a row.

    A district has at most one row per calendar day, and so does the
    registries' calendar, which is joined to the runs.
    """
    seen = days.distinct()
    periods = seen.groupBy("registry").agg(F.min("date").alias("begin"), F.max("date").alias("end"))
    places = seen.select("registry", *PLACE).distinct()
    # The days around the period close the runs at its ends.
    edges = places.join(F.broadcast(periods), "registry").select(
        "registry", *PLACE, F.explode(F.array(F.date_sub("begin", 1), F.date_add("end", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("registry", *PLACE).orderBy("date"))
    runs = (seen.select("registry", *PLACE, "date").unionByName(edges).withColumn("next", following)
            .where(F.datediff("next", "date") > 1)
            .select("registry", *PLACE, F.date_add("date", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day")))
    calendar = periods.select("registry", F.explode(F.sequence("begin", "end")).alias("date"))
    heard = seen.groupBy("registry", "date").agg(F.count("*").alias("heard"))
    so_far = Window.partitionBy("registry").orderBy("date")
    silence = (calendar.join(heard, ["registry", "date"], "left").join(places.groupBy("registry").agg(F.count("*").alias("places")), "registry")
               .withColumn("silent", F.col("places") - F.coalesce("heard", F.lit(0))).withColumn("upto", F.sum("silent").over(so_far)))
    before = silence.select("registry", F.col("date").alias("first_day"), (F.col("upto") - F.col("silent")).alias("before"), "places")
    upto = silence.select("registry", F.col("date").alias("last_day"), "upto")
    length = F.datediff("last_day", "first_day") + 1
    return runs.join(before, ["registry", "first_day"]).join(upto, ["registry", "last_day"]).select(
        "registry", *PLACE, "first_day", "last_day", length.alias("days"),
        ((F.col("upto") - F.col("before")) / (F.col("places") * length)).alias("silent_share"))
