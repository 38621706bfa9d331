"""Plan checks: JVM-side expressions, pruned scans, no single-task windows over facts."""

import importlib

import pytest

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fact_shuffles(plan: str) -> int:
    """Exchanges by key, without those that only gather the alias tables' entries."""
    lines = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    return sum("alias#" not in line for line in lines)


def sql_backed():
    for m in ["demographic", "enrolment", "biometric", "profile", "quality"]:
        mod = importlib.import_module(f"enumera.plans.{m}")
        for attr in sorted(dir(mod)):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and not attr.startswith("_") and callable(getattr(mod, name, None)):
                yield pytest.param(mod, name, id=name)


@pytest.mark.parametrize("mod,name", list(sql_backed()))
def test_relational_queries_stay_in_the_jvm(spark, small_dir, mod, name):
    plan = plan_of(getattr(mod, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, small_dir):
    from enumera.plans import biometric
    plan = plan_of(biometric.yearly_totals(spark, small_dir))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "source_file" not in schema and "district" not in schema and "bio_age_17_" in schema


def test_feature_lag_is_spread_by_day_chunks(spark, small_dir):
    from enumera.plans import demographic
    plan = plan_of(demographic.demographic_features(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(pincode" in plan and "_bucket" in plan


def test_shocks_are_found_without_place_names(spark, small_dir, monkeypatch):
    from enumera.plans import demographic
    shuffled = []
    find = demographic.demo.shock_events
    monkeypatch.setattr(demographic.demo, "shock_events", lambda df, *args: shuffled.append(df.columns) or find(df, *args))
    found = demographic.shock_events(spark, small_dir)
    assert len(shuffled) == 1 and not {"state", "district"} & set(shuffled[0])
    assert {"state", "district"} <= set(found.columns)
    assert demographic.shock_events(spark, small_dir, threshold=-1e9).collect() == []


def test_month_filter_runs_before_the_aggregate(spark, small_dir):
    from enumera.plans import enrolment
    df = enrolment.service_status(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.rfind("Filter") > optimized.find("Aggregate")


def test_locality_rollups_shuffle_once_after_the_rename(spark, small_dir):
    from enumera.plans import biometric
    plan = plan_of(biometric.seasonal_forecast(spark, small_dir))
    # One shuffle of the raw-name partial sums, one by locality; the monthly
    # sum and the mean over years then run in place.
    assert fact_shuffles(plan) == 2
    by_locality = [line for line in plan.split("\n") if "REPARTITION_BY_COL" in line]
    assert len(by_locality) == 1 and "hashpartitioning(district#" in by_locality[0]


@pytest.mark.parametrize("name", ["pincode_load_forecast", "state_load_forecast"])
def test_series_fits_stream_through_one_pandas_pass_per_partition(spark, small_dir, name):
    from enumera.plans import forecast
    plan = plan_of(getattr(forecast, name)(spark, small_dir))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
