"""The place that each pincode belongs to, agreed over the rows of all registries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enumera.functions.text import py_strip
from enumera.operators.cleaning import GEO_COLUMNS, remove_corrupted_geo_rows, validate_pincodes
from enumera.operators.places import normalize_geography, resolve_multi_state_districts

PLACE = ["state", "district"]


def counted_places(registries: list[DataFrame], state_aliases: DataFrame, district_aliases: DataFrame,
                   district_homes: DataFrame) -> DataFrame:
    """Rows per (pincode, canonical state, canonical district) over all registries.

    Rows without a place, with an all-digit name or with a malformed pincode
    are left out.  Raw spellings are counted first, so the names are
    canonicalised once per spelling and not once per row.
    """
    rows = reduce(DataFrame.unionByName, [r.select(*GEO_COLUMNS) for r in registries]).dropna()
    spellings = rows.groupBy(*GEO_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    usable = (spellings.withColumns({c: py_strip(c) for c in PLACE})
              .transform(remove_corrupted_geo_rows).transform(validate_pincodes))
    named = normalize_geography(usable, state_aliases, district_aliases)
    homed = resolve_multi_state_districts(named, district_homes, "state", "district")
    return homed.groupBy("pincode", *PLACE).agg(F.sum("row_count").alias("row_count"))


def _most_rows(state: str, district: str) -> Column:
    """Aggregate: the place with the most rows, ties by state, then district."""
    return F.min(F.struct((-F.col("row_count")).alias("minus_rows"), F.col(state).alias("state"),
                          F.col(district).alias("district")))


def pincode_directory(places: DataFrame) -> DataFrame:
    """One place per pincode, with its rows, the share that agrees and the number of places named."""
    agreed = places.groupBy("pincode").agg(_most_rows(*PLACE).alias("best"), F.sum("row_count").alias("row_count"),
                                           F.count(F.lit(1)).alias("places"))
    return agreed.select("pincode", "best.state", "best.district", "row_count",
                         (-F.col("best.minus_rows") / F.col("row_count")).alias("agreement"), "places")


def alias_suggestions(places: DataFrame) -> DataFrame:
    """Places whose pincodes mostly belong to another place: likely missing aliases."""
    # A pincode's partition holds one row per distinct place, not its rows.
    agreed = places.withColumn("_agreed", _most_rows(*PLACE).over(Window.partitionBy("pincode")))
    votes = agreed.groupBy(*PLACE, F.col("_agreed.state").alias("_to_state"),
                           F.col("_agreed.district").alias("_to_district")).agg(F.sum("row_count").alias("row_count"))
    best = votes.groupBy(*PLACE).agg(_most_rows("_to_state", "_to_district").alias("best"),
                                     F.sum("row_count").alias("row_count"))
    found = best.select(*PLACE, F.col("best.state").alias("suggested_state"),
                        F.col("best.district").alias("suggested_district"), "row_count",
                        (-F.col("best.minus_rows") / F.col("row_count")).alias("support"))
    return found.filter("state <> suggested_state OR district <> suggested_district")
