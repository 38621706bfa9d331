import pytest
from pyspark.sql import functions as F

from enumera.operators import places


@pytest.fixture
def lookups(spark):
    # Made-up lookups in the shape of the registry's alias tables.
    states = spark.createDataFrame([("Orissa", "Odisha"), ("Jammu And Kashmir", "Jammu and Kashmir")], "alias string, state string")
    districts = spark.createDataFrame(
        [("aurangabad", "Maharashtra", "Chhatrapati Sambhajinagar"), ("gurgaon", None, "Gurugram"),
         ("bid", "Maharashtra", "Beed"), ("beed", "Maharashtra", "Beed"), ("gondiya *", None, "Gondia")],
        "alias string, state string, district string")
    homes = spark.createDataFrame([("K.V. Rangareddy", "Telangana"), ("Raigarh", "Chhattisgarh")],
                                  "district string, state string")
    return states, districts, homes


def test_state_names(spark, lookups):
    states, _, _ = lookups
    df = spark.createDataFrame([("\tORISSA",), ("jammu & kashmir",), ("dadra & nagar haveli",), (None,)], "state string")
    got = [r[0] for r in places.normalize_state(df, states).collect()]
    assert got == ["Odisha", "Jammu & Kashmir", "Dadra & Nagar Haveli", None]


def test_geography_scoped_and_any_state(spark, lookups):
    states, districts, _ = lookups
    df = spark.createDataFrame([("Maharashtra", "AURANGABAD "), ("Bihar", "aurangabad"), ("Haryana", " Gurgaon"),
                                ("Jammu & Kashmir", "a  &  b")], "state string, district string")
    out = places.normalize_geography(df, states, districts).collect()
    assert [r.district for r in out] == ["Chhatrapati Sambhajinagar", "Aurangabad", "Gurugram", "A And B"]
    again = places.normalize_geography(spark.createDataFrame(out), states, districts).collect()
    assert again == out


def test_merge_district_duplicates_sums_spellings(spark, lookups):
    states, districts, _ = lookups
    rows = [("Maharashtra", "Bid", 1, 2, 3), ("maharashtra ", "BEED", 4, 5, 6), ("Maharashtra", "mumbai  city", 1, 1, 1),
            ("Maharashtra", "Gondiya *", 0, 1, 0), ("Odisha", "Bid", 9, 9, 9)]
    df = spark.createDataFrame([(None, s, d, "400001", a, b, c) for s, d, a, b, c in rows],
                               "date date, state string, district string, pincode string, age_0_5 int, age_5_17 int, age_18_greater int")
    merged = places.merge_district_duplicates(df, "Maharashtra", states, districts)
    got = {r.district: (r.age_0_5, r.age_5_17, r.age_18_greater) for r in merged.collect()}
    assert got == {"Beed": (5, 7, 9), "Mumbai City": (1, 1, 1), "Gondia": (0, 1, 0)}
    census = places.district_census(merged).first()
    assert census.district_count == 3 and census.districts == ["Beed", "Gondia", "Mumbai City"]


def test_renames_and_forced_homes(spark, lookups):
    _, districts, homes = lookups
    df = spark.createDataFrame([("x", "gurgaon"), ("x", None), ("Andhra Pradesh", "k.v. rangareddy"),
                                ("x", "janjgir-champa")], "state string, district string")
    renamed = [r.district for r in places.renamed_districts(df, districts).collect()]
    assert renamed == ["Gurugram", None, "K.V. Rangareddy", "Janjgir-Champa"]
    forced = places.resolve_multi_state_districts(places.clean_place_columns(df), homes).collect()
    assert forced[2].state_clean == "Telangana" and forced[2].district_clean == "K.V. Rangareddy"


def test_large_alias_table(spark, lookups):
    states, districts, _ = lookups
    # Made-up entries that no row needs.
    more = spark.range(200_000).select(F.concat(F.lit("Old "), "id").alias("alias"), F.lit("Nowhere").alias("state"))
    df = spark.createDataFrame([("orissa", "gurgaon"), ("old 150000", "x")], "state string, district string")
    got = places.normalize_geography(df, states.unionByName(more), districts).collect()
    assert {tuple(r) for r in got} == {("Odisha", "Gurugram"), ("Nowhere", "X")}
