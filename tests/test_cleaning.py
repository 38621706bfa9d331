import datetime as dt

import pytest
from pyspark.sql import functions as F

from enumera.operators import cleaning
from enumera.operators.demographic import migration_index, shock_events, with_places
from enumera.operators.features import engineer_features, migration_shock


@pytest.fixture
def dirty(spark):
    # Made-up rows for the test: a header in raw spelling and every kind of dirt.
    rows = [
        (0, "a.csv", "01-03-2025", "Maharashtra", "Pune", "411001", "10", "40"),
        (1, "a.csv", "1-4-2025", "Maharashtra", "Pune", "411001", "abc", "700"),
        (2, "a.csv", "01-05-2025", "Maharashtra", "Pune", "411001", "5", "-3"),
        (3, "a.csv", "31-02-2025", "Maharashtra", "Pune", "411001", None, "20"),
        (4, "a.csv", "01-03-2025", None, "Pune", "411002", "1", "1"),
        (5, "a.csv", "01-03-2025", "Maharashtra", "Pune", None, "1", "1"),
        (6, "a.csv", "01-03-2025", "100000", "100000", "100000", "1", "1"),
        (7, "a.csv", "01-03-2025", "Odisha", "Jajpur", "7550", "1", "1"),
        (8, "a.csv", "01-03-2025", "Odisha", "Jajpur", "75500A", "1", "1"),
    ]
    return spark.createDataFrame(
        rows, "row_id bigint, source_file string, ` Date ` string, STATE string, District string, pincode string, "
              "`demo age 5 17` string, demo_age_17_ string")


def test_clean_keeps_four_rows(dirty):
    out = cleaning.clean_demographic(dirty).orderBy("row_id").collect()
    assert [r.row_id for r in out] == [0, 1, 2, 3]
    assert [r.date for r in out] == [dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 5, 1), None]
    assert [(r.demo_age_5_17, r.demo_age_17_) for r in out] == [(10, 40), (0, 700), (5, 0), (0, 20)]


def test_audit_counts_first_failing_rule(dirty):
    a = cleaning.cleaning_audit(dirty).first().asDict()
    assert a == {"rows_loaded": 9, "removed_missing_geo": 2, "removed_numeric_geo": 1,
                 "removed_bad_pincode": 2, "rows_kept": 4}
    assert a["rows_loaded"] == a["removed_missing_geo"] + a["removed_numeric_geo"] + a["removed_bad_pincode"] + a["rows_kept"]


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1, "x")], "row_id bigint, state string")
    with pytest.raises(ValueError, match="date, district, pincode, demo_age_5_17, demo_age_17_"):
        cleaning.clean_demographic(df)


def test_features_and_shock(dirty):
    feats = engineer_features(cleaning.clean_demographic(dirty))
    rows = {r.row_id: r for r in feats.collect()}
    assert [rows[i].adult_change for i in range(4)] == [0, 660, -700, 20]
    assert rows[2].dependency_ratio == pytest.approx(5e9)
    assert rows[0].child_share == pytest.approx(10 / 50)
    shocks = {r.row_id: r.shock for r in migration_shock(feats).collect()}
    assert shocks == {0: None, 1: 660, 2: -1360, 3: 720}
    assert [r.row_id for r in shock_events(feats).collect()] == [2]
    assert migration_index(feats).first().avg_monthly_adult_change == pytest.approx(-5)


def test_shock_events_find_their_places(spark):
    # Made-up rows: ids that come twice, once with other names, a missing date and a copy of a whole row.
    rows = [(0, "1-1-2024", "S", "D", "100001", "0", "900"), (1, "2-1-2024", "S", "E", "100001", "0", "0"),
            (1, "2-1-2024", "T", "F", "100002", "0", "7"), (2, "1-1-2024", "T", "F", "100002", "0", "1"),
            (3, None, "S", "G", "100001", "0", "950"), (4, None, "S", "G", "100001", "0", "5"), (4, None, "S", "G", "100001", "0", "5")]
    clean = cleaning.clean_demographic(spark.createDataFrame(
        rows, "row_id long, date string, state string, district string, pincode string, demo_age_5_17 string, demo_age_17_ string"))
    feats = engineer_features(clean)
    found = with_places(shock_events(feats.drop("state", "district")), clean).collect()
    assert found == shock_events(feats).collect()
    assert [(r.row_id, r.date, r.district, r.shock) for r in found] == [
        (1, dt.date(2024, 1, 2), "E", -900), (4, None, "G", -1895)]


def test_events_alike_but_for_their_names_take_one_name_each(spark):
    # Made-up rows: the id 2 comes twice, on one day and with one count, in two districts.
    schema = "row_id long, date date, state string, district string, pincode string, demo_age_17_ double, adult_change double"
    day = dt.date(2024, 1, 1)
    rows = [(1, day, "S", "D", "100001", 5.0, 2000.0), (2, day, "S", "D", "100001", 5.0, 1000.0), (2, day, "S", "E", "100001", 5.0, 1000.0),
            (3, day, "S", "D", "100001", 5.0, 0.0)]
    changes = spark.createDataFrame(rows, schema)
    found = with_places(shock_events(changes.drop("state", "district"), threshold=1), changes).collect()
    assert sorted((r.row_id, r.district, r.shock) for r in found if r.row_id == 2) == [(2, "D", -1000), (2, "E", 0)]


def test_first_row_can_stay_null(dirty):
    from enumera.operators.features import migration_proxy
    feats = migration_proxy(cleaning.clean_demographic(dirty), fill_first=None)
    mean = feats.groupBy("pincode").agg(F.avg("adult_change")).first()[1]
    assert mean == pytest.approx(-20 / 3)
