"""Biometric update reports: calendar totals, place totals, map table, and
the locality load shares and seasonal profile that feed load planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enumera.functions.dates import parse_day_first_strict, year_month
from enumera.functions.numbers import round_half_even
from enumera.functions.outlines import outline_shape
from enumera.operators.places import (clean_place_columns, resolve_multi_state_districts,
                                      state_join_key)
from enumera.operators.ranking import top_n

CHILD, ADULT = "bio_age_5_17", "bio_age_17_"


def with_strict_dates(df: DataFrame) -> DataFrame:
    """``DD-MM-YYYY`` (or ``D-M-YYYY``) to a date; any other value fails the job."""
    return df.withColumn("date", parse_day_first_strict(F.col("date")))


def row_load(df: DataFrame, name: str = "load") -> DataFrame:
    """child + adult per row, null if either is null."""
    return df.withColumn(name, F.col(CHILD) + F.col(ADULT))


def _sum0(c, alias):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(alias)


def yearly_totals(typed: DataFrame) -> DataFrame:
    rows = row_load(typed, "_total")
    return rows.groupBy(F.year("date").alias("year")).agg(_sum0("_total", "total"))


def latest_records(typed: DataFrame, n: int = 20) -> DataFrame:
    """The n latest rows by date (higher row_id first on a tie), numbered oldest first."""
    rows = row_load(typed, "total").select("row_id", "date", "total")
    latest = rows.orderBy(F.col("date").desc(), F.col("row_id").desc()).limit(n)
    oldest_first = Window.orderBy(F.col("date").asc(), F.col("row_id").asc())
    return latest.withColumn("rank", F.row_number().over(oldest_first).cast("int"))


def monthly_adult_contribution(typed: DataFrame) -> DataFrame:
    """Adult share of updates per year-month in percent, rounded half-even to 2 places."""
    agg = typed.groupBy(year_month("date").alias("year_month")).agg(
        _sum0(ADULT, "_a"), _sum0(CHILD, "_c"))
    pct = F.try_divide(F.col("_a").cast("double"), (F.col("_a") + F.col("_c")).cast("double")) * 100
    return agg.select("year_month", round_half_even(pct, 2).alias("adult_pct"))


def daily_biometric(typed: DataFrame) -> DataFrame:
    """Sum of each band per date and their total."""
    agg = typed.groupBy("date").agg(_sum0(CHILD, CHILD), _sum0(ADULT, ADULT))
    return agg.withColumn("total", F.col(CHILD) + F.col(ADULT))


def spike_and_drop(daily: DataFrame) -> DataFrame:
    """Highest and lowest daily total; the earliest date wins a tie."""
    ext = daily.agg(F.min(F.struct((-F.col("total")).alias("k"), F.col("date").alias("d"))).alias("hi"),
                    F.min(F.struct(F.col("total").alias("k"), F.col("date").alias("d"))).alias("lo"))
    both = ext.select(F.explode(F.array(
        F.struct(F.lit("spike").alias("kind"), F.col("hi.d").alias("date"), (-F.col("hi.k")).alias("total")),
        F.struct(F.lit("drop").alias("kind"), F.col("lo.d").alias("date"), F.col("lo.k").alias("total")),
    )).alias("x"))
    return both.filter(F.col("x.date").isNotNull()).select("x.kind", "x.date", "x.total")


def _by_raw_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Band sums per raw name spelling.

    Canonical names depend only on the raw ones, so reports grouped by a
    canonical name first sum per raw spelling (combined map-side) and run
    the string expressions on those few groups instead of on every row.
    """
    return df.groupBy(*names).agg(F.sum(CHILD).alias(CHILD), F.sum(ADULT).alias(ADULT))


def state_biometric(df: DataFrame, district_homes: DataFrame) -> DataFrame:
    """Band sums per cleaned state, split-state districts moved to their home state."""
    pre = _by_raw_names(df, ["state", "district"])
    rows = resolve_multi_state_districts(clean_place_columns(pre), district_homes)
    agg = (rows.filter(F.col("state_clean").isNotNull()).groupBy("state_clean")
           .agg(_sum0(CHILD, CHILD), _sum0(ADULT, ADULT)))
    return agg.withColumn("total_biometric", F.col(CHILD) + F.col(ADULT))


def region_totals(regions: DataFrame, states: DataFrame) -> DataFrame:
    """Every boundary region with the totals of the states whose key matches.

    Both sides are small aggregates; the left join keeps one row per region.
    """
    by_key = (states.groupBy(state_join_key("state_clean").alias("_key"))
              .agg(*[F.sum(c).alias(c) for c in (CHILD, ADULT, "total_biometric")]))
    keyed = regions.withColumn("_key", state_join_key("region_name"))
    return keyed.join(by_key, "_key", "left").select("region_name", "geometry", CHILD, ADULT, "total_biometric")


def top_biometric_districts(df: DataFrame, n: int = 20) -> DataFrame:
    """Districts by cleaned name alone (equal names in two states merge)."""
    pre = _by_raw_names(df.withColumn("state", F.lit(None).cast("string")), ["district", "state"])
    rows = clean_place_columns(pre).filter(F.col("district_clean").isNotNull())
    agg = rows.groupBy("district_clean").agg(_sum0(CHILD, CHILD), _sum0(ADULT, ADULT))
    agg = agg.withColumn("total_biometric", F.col(CHILD) + F.col(ADULT))
    return top_n(agg, [F.col("total_biometric").desc(), F.col("district_clean").asc()], n)


LOCALITY = ["district", "pincode"]


def load_share(rows: DataFrame) -> DataFrame:
    """Load per (district, pincode) and its share of all load.

    ``rows`` carries ``district``, ``pincode`` and ``load``.  The grand total
    is a scalar subquery over the aggregate.
    """
    kept = rows.dropna(subset=LOCALITY)
    agg = kept.groupBy(*LOCALITY).agg(_sum0("load", "load"))
    total = agg.agg(F.sum("load").cast("double")).scalar()
    return agg.select(*LOCALITY, "load", F.try_divide(F.col("load").cast("double"), total).alias("share"))


def seasonal_forecast(rows: DataFrame) -> DataFrame:
    """Mean over the years with data of the monthly load per locality.

    ``rows`` carries ``district``, ``pincode``, ``load`` and either ``date``
    or ``year`` and ``month`` (partial sums are fine).
    """
    kept = rows.dropna(subset=LOCALITY)
    if "year" not in kept.columns:
        kept = kept.withColumns({"year": F.year("date"), "month": F.month("date")})
    monthly = kept.groupBy("year", "month", *LOCALITY).agg(_sum0("load", "_load"))
    return monthly.groupBy("month", *LOCALITY).agg(F.avg("_load").alias("predicted_monthly_load"))


def top_annual_spots(seasonal: DataFrame, n: int = 20) -> DataFrame:
    annual = seasonal.groupBy(*LOCALITY).agg(F.sum("predicted_monthly_load").alias("annual_load"))
    labelled = annual.withColumn("spot_label", F.concat(F.col("district"), F.lit(" ("), F.col("pincode"), F.lit(")")))
    best = top_n(labelled, [F.col("annual_load").desc(), F.col("district").asc(), F.col("pincode").asc()], n)
    return best.select("district", "pincode", "spot_label", "annual_load", "rank")


def seasonal_matrix(seasonal: DataFrame, top: DataFrame, drop_months=(1, 2, 8)) -> DataFrame:
    """Long-form month-by-spot matrix of typical load for the top spots; gaps are 0."""
    months = [m for m in range(1, 13) if m not in set(drop_months)]
    grid = top.select(*LOCALITY, "spot_label", "rank",
                      F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    # Cut the seasonal table to the top spots first (an inner join with the n
    # broadcast spots, unique per locality), so the outer join's other side
    # holds at most n * 12 rows whatever the number of localities.  A semi
    # join would be pushed below the aggregate onto every raw row.
    spots = seasonal.join(F.broadcast(top.select(*LOCALITY)), LOCALITY, "inner")
    joined = grid.join(spots, [*LOCALITY, "month"], "left")
    return joined.select("spot_label", "rank", "month",
                         F.coalesce(F.col("predicted_monthly_load"), F.lit(0.0)).alias("load"))


def top_spot_months(seasonal: DataFrame, top: DataFrame) -> DataFrame:
    """Seasonal rows of the top spots only, with their label and rank."""
    return seasonal.join(F.broadcast(top.select(*LOCALITY, "spot_label", "rank")), LOCALITY, "inner")


def seasonal_matrix_wide(matrix: DataFrame, drop_months=(1, 2, 8)) -> DataFrame:
    """One row per top spot and one column per kept month, in rank order."""
    months = [m for m in range(1, 13) if m not in set(drop_months)]
    wide = matrix.groupBy("spot_label", "rank").pivot("month", months).agg(F.first("load"))
    return wide.fillna(0.0).orderBy("rank")


def spike_attribution(loads: DataFrame, daily: DataFrame) -> DataFrame:
    """Each district's load on the spike and drop days against its usual load.

    ``loads`` holds one row per (state, district, date) with ``load``, and
    ``daily`` the national totals.  Usual is the mean over the other dates of
    the same weekday; a date without rows of the district counts as 0.
    """
    dates = daily.groupBy(F.weekday("date").alias("weekday")).agg(F.count(F.lit(1)).alias("dates"))
    days = spike_and_drop(daily).withColumn("weekday", F.weekday("date")).join(dates, "weekday")
    both = days.agg(F.collect_list(F.struct("kind", "date", "weekday", "dates"))).scalar()
    rows = loads.withColumn("_days", both).select("state", "district", "load", F.col("date").alias("_on"),
                                                  F.explode("_days").alias("_day"))
    that_day = F.col("_on") == F.col("_day.date")
    same_weekday = (F.weekday("_on") == F.col("_day.weekday")) & ~that_day
    sums = rows.groupBy("state", "district", "_day").agg(
        F.sum(F.when(that_day, F.col("load")).otherwise(0)).alias("load"),
        F.sum(F.when(same_weekday, F.col("load")).otherwise(0)).alias("_others"))
    usual = F.when(F.col("_day.dates") > 1, F.col("_others") / (F.col("_day.dates") - 1))
    return sums.select("_day.kind", "state", "district", "_day.date", "load", usual.alias("usual"),
                       (F.col("load") - usual).alias("excess"))


def shaded_regions(outlines: DataFrame, states: DataFrame) -> DataFrame:
    """Every region with its total, its shade from 0 (lowest total) to 1 (highest), and its shape."""
    totals = region_totals(outlines.withColumnRenamed("outline", "geometry"), states)
    ends = totals.agg(F.struct(F.min("total_biometric").alias("low"), F.max("total_biometric").alias("high"))).scalar()
    above, span = F.col("total_biometric") - ends.getField("low"), ends.getField("high") - ends.getField("low")
    shade = F.when(span == 0, above.cast("double")).otherwise(F.try_divide(above, span))
    shaped = totals.withColumns({"shade": shade, "_shape": outline_shape("geometry")})
    return shaped.select("region_name", "total_biometric", "shade", "_shape.*")


def region_map(regions: DataFrame) -> DataFrame:
    """The map as one row of SVG text: shaded outlines, labelled with name and total.

    There is one short row per region, a fixed number, so one task can join them.
    """
    label_size = F.greatest(F.max("max_x") - F.min("min_x"), F.max("max_y") - F.min("min_y")) / 80
    fill = F.when(F.col("shade").isNull(), 'fill="#cccccc"').otherwise(
        F.concat(F.lit('fill="#08519c" fill-opacity="'), F.round(0.1 + 0.8 * F.col("shade"), 3), F.lit('"')))
    name = F.replace(F.replace("region_name", F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
    area = F.concat(F.lit('<path fill-rule="evenodd" '), fill, F.lit(' d="'), "path", F.lit('"/>'))
    label = F.concat(F.lit('<text x="'), "label_x", F.lit('" y="'), -F.col("label_y"), F.lit('">'), name, F.lit(" "),
                     "total_biometric", F.lit("</text>"))

    def drawn(item: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.when(item.isNotNull(), F.struct("region_name", item.alias("part")))))
        return F.concat_ws("\n", parts.getField("part"))

    view = F.concat_ws(" ", F.min("min_x"), -F.max("max_y"), F.max("max_x") - F.min("min_x"), F.max("max_y") - F.min("min_y"))
    start = F.concat(F.lit('<svg xmlns="http://www.w3.org/2000/svg" viewBox="'), view, F.lit('" stroke="#ffffff" stroke-width="'),
                     label_size / 10, F.lit('">'))
    texts = F.concat(F.lit('<g fill="#000000" stroke="none" text-anchor="middle" font-size="'), label_size, F.lit('">'))
    return regions.agg(F.concat_ws("\n", start, drawn(area), texts, drawn(label), F.lit("</g>\n</svg>")).alias("svg"))
