"""The districts' parts of the national forecast; made-up loads but for the last test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enumera.operators.load_plan import faded, split_load
from enumera.operators.places import normalize_geography
from enumera.plans.forecast import capacity_forecast, load_plan_job

LAST = dt.date(2025, 12, 31)


def test_shares_follow_each_districts_course(spark):
    rows = []
    for k in range(1000):
        day = LAST - dt.timedelta(days=k)
        rows += [("S", "steady", day, 100.0), ("S", "rises", day, 150.0 - k / 10), ("T", "falls", day, 50.0 + k / 10), (None, None, day, 100.05)]
    past = spark.createDataFrame(rows, "state string, district string, date date, load double")
    past = past.withColumn("load", faded(F.col("load"), F.col("date"), F.lit(LAST)))
    days = spark.createDataFrame([(LAST + dt.timedelta(days=k), 1000.0 * k) for k in range(3)], "date date, national_load double")
    got = {(r.district, r.national_load): r for r in split_load(past, days).collect()}
    assert len(got) == 12 and got["steady", 0.0].load == 0
    assert got["steady", 2000.0].load == pytest.approx(500, rel=0.01) and got["rises", 2000.0].load > 1.1 * got["falls", 2000.0].load
    assert sum(r.load for (_, n), r in got.items() if n == 1000) == pytest.approx(1000)
    assert got["rises", 1000.0].state_load == pytest.approx(got["rises", 1000.0].load + got["steady", 1000.0].load)


def test_no_past_load_is_split_evenly(spark):
    past = spark.createDataFrame([("S", "A", 0.0), ("S", "B", 0.0)], "state string, district string, load double")
    days = spark.createDataFrame([(LAST, 10.0)], "date date, national_load double")
    assert [r.load for r in split_load(past, days).collect()] == [5.0, 5.0]


def test_plan_adds_up_and_is_as_good_as_a_split_by_past_shares(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/biometric_rows.parquet").withColumn("day", F.to_date("date", "dd-MM-yyyy"))
    cutoff = rows.agg(F.date_sub(F.max("day"), 180)).first()[0]
    rows.where(F.col("day") <= cutoff).drop("day").write.parquet(str(tmp_path / "biometric_rows.parquet"))
    for name in ("state_aliases", "district_aliases"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = load_plan_job(spark, str(tmp_path)).toPandas()
    daily = plan.groupby("date").agg(load=("load", "sum"), national=("national_load", "first"))
    assert len(daily) == 180 and (abs(daily["load"] - daily["national"]) <= 1e-6 * daily["national"]).all()
    capacity = capacity_forecast(spark, str(tmp_path)).toPandas().set_index("date")["pred_total"]
    assert (abs(daily["national"] - capacity) <= 0.51).all()
    by_state = plan.groupby(["state", "date"]).agg(load=("load", "sum"), state_load=("state_load", "first"))
    assert (abs(by_state["load"] - by_state["state_load"]) <= 1e-6 * by_state["state_load"] + 1e-9).all()
    # The loads that came, against this plan and against a split by the districts' whole past.
    aliases = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("state_aliases", "district_aliases")]
    load = F.coalesce("bio_age_5_17", F.lit(0)) + F.coalesce("bio_age_17_", F.lit(0))
    named = normalize_geography(rows, *aliases, district_col="district").groupBy("state", "district", "day").agg(F.sum(load).alias("came")).toPandas()
    past = named[named["day"] <= cutoff].groupby(["state", "district"])["came"].sum()
    plan = plan.merge((past / past.sum()).rename("share").reset_index(), on=["state", "district"], how="left")
    plan = plan.merge(named.rename(columns={"day": "date"}), on=["state", "district", "date"], how="left").fillna({"came": 0})
    error, simple = (abs(p - plan["came"]).mean() for p in (plan["load"], plan["share"] * plan["national_load"]))
    assert error <= 1.1 * simple
