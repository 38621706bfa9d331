"""District trends and reporting gaps on hand-worked rows, made up for the tests."""

import datetime as dt

import pytest

from enumera.operators.trends import activity_trend, reporting_gaps
from enumera.plans.trends import reporting_gaps as gaps_of_registries


def test_twelve_month_totals_against_the_year_before(spark):
    rows = [("S", "D", f"{year}-{month:02d}", n, 0.0, 7) for year, n in ((2023, 10), (2024, 15)) for month in range(1, 13)]
    rows += [("S", "Late", "2024-12", 4, 2.0, 0)]
    schema = "state string, district string, month string, enrolments long, demographic_updates double, biometric_updates long"
    got = {(r.district, r.month): r for r in activity_trend(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 26 and min(m for _, m in got) == "2023-12"
    assert [(got["D", m].enrolments, got["D", m].enrolment_ratio) for m in ("2023-12", "2024-01", "2024-12")] == [(120, None), (125, None), (180, 1.5)]
    assert (got["Late", "2024-11"].enrolments, got["Late", "2024-12"].enrolments, got["Late", "2024-12"].enrolment_ratio) == (0, 4, None)
    assert got["D", "2024-12"].demographic_ratio is None and got["D", "2024-12"].biometric_ratio == 1


def test_gaps_end_at_the_registrys_period(spark):
    days = {("enrolment", "A"): (3, 4, 10, 10), ("enrolment", "B"): (1, 2, 5, 6, 7, 8, 9, 10), ("biometric", "A"): (5, 6)}
    rows = [(registry, "S", district, dt.date(2025, 3, k)) for (registry, district), on in days.items() for k in on]
    got = {(r.registry, r.district, r.first_day.day, r.last_day.day, r.days): r.silent_share
           for r in reporting_gaps(spark.createDataFrame(rows, "registry string, state string, district string, date date")).collect()}
    assert got == {("enrolment", "A", 1, 2, 2): 0.5, ("enrolment", "A", 5, 9, 5): 0.5, ("enrolment", "B", 3, 4, 2): 0.5}


def test_a_day_on_which_all_are_silent(spark):
    rows = [("r", "S", d, dt.date(2025, 3, k)) for d in "AB" for k in (1, 3)]
    got = reporting_gaps(spark.createDataFrame(rows, "registry string, state string, district string, date date")).collect()
    assert [r.silent_share for r in got] == pytest.approx([1.0, 1.0])


def test_the_registries_are_read_once(spark, tmp_path):
    places = "date string, state string, district string, pincode string"
    tables = {
        "enrolment_rows": ([(f"{d:02d}-03-2025", "S", "D", "560001", 1, 1, 1) for d in (1, 1, 4)], f"{places}, age_0_5 int, age_5_17 int, age_18_greater int"),
        "demographic_rows": ([(f"{d:02d}-03-2025", "S", "D", "560001", "1", "1") for d in (1, 2)], f"{places}, demo_age_5_17 string, demo_age_17_ string"),
        "biometric_rows": ([(f"{d:02d}-03-2025", "S", "D", "560001", 1, 1) for d in (1, 3)], f"{places}, bio_age_5_17 long, bio_age_17_ long"),
        "state_aliases": ([], "alias string, state string"), "district_aliases": ([], "state string, alias string, district string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    gaps = gaps_of_registries(spark, str(tmp_path))
    assert sorted((r.registry, r.first_day.day, r.last_day.day) for r in gaps.collect()) == [("biometric", 2, 2), ("enrolment", 2, 3)]
    assert not [f for f in gaps.inputFiles() if str(tmp_path) in f and "_rows.parquet" in f]
