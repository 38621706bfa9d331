"""Reports and small operators on made-up rows whose results are worked out by hand."""

import datetime as dt
import os

import pytest

from enumera.functions.dates import calendar_parts
from enumera.operators import biometric as bio
from enumera.operators import demographic as demo
from enumera.operators.features import place_labels
from enumera.operators.profile import histogram
from enumera.plans.forecast import capacity_forecast_job, top_future_districts_of
from enumera.sources.tables import parquet_scan


@pytest.fixture
def features(spark):
    rows = [("S", "A", -20.0, 0.5, 1.0), ("S", "A", -40.0, 0.3, 3.0), ("S", "B", 10.0, 0.1, 0.5), ("S", None, 9.0, 0.9, 9.0)]
    return spark.createDataFrame(rows, "state string, district string, adult_change double, child_share double, dependency_ratio double")


def test_district_scores(features):
    # District A: change -30, share 0.4, ratio 2; district B: 10, 0.1, 0.5.
    stress = {r.district: r.stress_index for r in demo.stress_index(features).collect()}
    assert stress == pytest.approx({"A": 15 + 0.6 + 0.08, "B": -5 + 0.15 + 0.02})
    unequal = {r.district: r.inequality_index for r in demo.inequality_index(features).collect()}
    assert unequal == pytest.approx({"A": 0.8 + 12 + 0.08, "B": 0.2 - 4 + 0.02})
    assert [r.district for r in demo.welfare_targets(features).collect()] == ["A"]
    assert [r.district for r in demo.vulnerable_districts(features).collect()] == ["A"]


def test_region_totals_keep_regions_without_a_state(spark):
    states = spark.createDataFrame([("Pura ", 1, 2, 3)], "state_clean string, bio_age_5_17 long, bio_age_17_ long, total_biometric long")
    regions = spark.createDataFrame([("PURA", b"x"), ("SEA", b"y")], "region_name string, geometry binary")
    assert {r.region_name: r.total_biometric for r in bio.region_totals(regions, states).collect()} == {"PURA": 3, "SEA": None}


def test_histogram_bounds_apply_singly(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "v double")
    for bounds, lowest, highest, rows in (({}, 0, 10, 11), ({"lo": 4}, 4, 10, 7), ({"hi": 4}, 0, 4, 5), ({"lo": 2, "hi": 3}, 2, 3, 2)):
        bins = histogram(df, "v", bins=5, **bounds).orderBy("bin").collect()
        assert (bins[0].lower, bins[-1].upper, sum(b["count"] for b in bins)) == (lowest, highest, rows)


def test_top_future_districts(spark):
    loads = spark.createDataFrame([("A", "1", 5), ("A", "2", 5), ("B", "1", 10), ("C", "1", 11)],
                                  "district string, pincode string, future_biometric_load long")
    assert [(r.district, r.future_load) for r in top_future_districts_of(loads, 2).collect()] == [("C", 11), ("A", 10)]


def test_calendar_parts_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), "S", "D", "100001")], "date date, state string, district string, pincode string")
    r = place_labels(calendar_parts(df)).first()
    assert (r.year, r.month, r.month_name, r.year_month, r.weekday, r.weekday_order) == (2024, 2, "February", "2024-02", "Thursday", 4)
    assert (r.spot_label, r.place) == ("D (100001)", "D, S")


def test_parquet_scan_parses_text_dates_only(spark, small_dir, tmp_path):
    parsed = parquet_scan(spark, os.path.join(small_dir, "biometric_rows.parquet"))
    assert dict(parsed.dtypes)["date"] == "date"
    parsed.limit(5).write.parquet(str(tmp_path / "typed"))
    assert parquet_scan(spark, str(tmp_path / "typed")).count() == 5
