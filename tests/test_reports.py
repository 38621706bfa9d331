import datetime as dt

import pytest
from pyspark.sql import functions as F

from enumera.operators import biometric as bio
from enumera.operators import enrolment as enr
from enumera.operators import forecast as fc
from enumera.operators import profile
from enumera.operators.demographic import classify_migration


def test_service_status_thresholds(spark):
    values = [0] + [100] * 8 + [200]
    rows = [(dt.date(2025, 9, 1), "S", "D", f"4110{i:02d}", 0, v, 0) for i, v in enumerate(values)]
    rows.append((dt.date(2025, 9, 1), "S", "Lone", "500001", 0, 7, 0))
    df = spark.createDataFrame(rows, "date date, state string, district string, pincode string, "
                                     "age_0_5 int, age_5_17 int, age_18_greater int")
    out = enr.service_status(df).collect()
    d = [r for r in out if r.district == "D"]
    assert d[0].mu == pytest.approx(100) and d[0].sigma == pytest.approx(47.14, abs=0.01)
    assert d[0].low_thresh == pytest.approx(52.86, abs=0.01) and d[0].high_thresh == pytest.approx(194.28, abs=0.01)
    assert sorted(r.status for r in d).count("Normal") == 8
    assert {r.enrollment: r.status for r in d if r.status != "Normal"} == {0: "Underserved", 200: "Overserved"}
    lone = [r for r in out if r.district == "Lone"][0]
    assert lone.sigma is None and lone.low_thresh == 0 and lone.status == "Normal"


def test_box_statistics_and_quantile(spark):
    totals = spark.createDataFrame([("S", str(i), t) for i, t in enumerate([1, 2, 4, 10])], "state string, pincode string, total long")
    box = enr.pincode_variability(totals).first()
    assert (box.q1, box.median, box.q3) == (1.75, 3.0, 5.5)
    assert (box.lower_whisker, box.upper_whisker, box.outliers, box.pincodes) == (1, 10, 0, 4)
    assert enr.pincode_total_quantile(totals).first()[0] == pytest.approx(9.1)


def test_trend_line_and_correlation(spark):
    summary = spark.createDataFrame([("a", 1, 2), ("b", 2, 4), ("c", 3, 9)], "district string, age_0_5 long, age_5_17 long")
    assert enr.age_correlation(summary).first().r == pytest.approx(0.9707, abs=1e-4)
    fit = enr.age_trendline(summary).first()
    assert fit.slope == pytest.approx(3.5) and fit.intercept == pytest.approx(-2)
    top = enr.residual_outliers(enr.age_trendline(summary), 1).first()
    assert top.district == "b" and top.abs_residual == pytest.approx(1)
    flat = spark.createDataFrame([("a", 1, 2)], "district string, age_0_5 long, age_5_17 long")
    assert enr.age_correlation(flat).first().r is None
    assert enr.residual_outliers(enr.age_trendline(flat)).count() == 0


def test_weekday_mean_is_over_rows(spark):
    rows = [(dt.date(2025, 3, 3), 2, 0, 0), (dt.date(2025, 3, 3), 4, 0, 0), (dt.date(2025, 3, 10), 9, 0, 0)]
    df = spark.createDataFrame(rows, "date date, age_0_5 int, age_5_17 int, age_18_greater int")
    out = enr.weekday_enrolment(df).filter(F.col("age_group") == "age_0_5").first()
    assert (out.weekday, out.weekday_order, out.mean_enrolments) == ("Monday", 1, 5.0)


def test_migration_classes(spark):
    df = spark.createDataFrame([(v,) for v in [10.1, 10.0, 2.0, -2.0, -10.0, -10.1, None]], "x double")
    got = [r[0] for r in df.select(classify_migration("x")).collect()]
    assert got == ["High In-Migration", "Moderate In-Migration", "Stable", "Stable", "Moderate Out-Migration",
                   "High Out-Migration", "High Out-Migration"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "v double")
    out = profile.histogram(df, "v", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [1, 1, 0, 0, 1]
    assert out[0].lower == 0.0 and out[-1].upper == 10.0
    const = profile.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", bins=2).orderBy("bin").collect()
    assert [r["count"] for r in const] == [0, 2] and const[0].lower == 2.5
    twice = spark.createDataFrame([(0.0,), (None,), (10.0,)] * 2, "v double")
    assert [r["count"] for r in profile.histogram(twice, "v", bins=2).orderBy("bin").collect()] == [2, 2]
    for rows in ([], [(None,)]):
        assert profile.histogram(spark.createDataFrame(rows, "v double"), "v").collect() == []


def test_seasonal_mean_over_years_with_rows(spark):
    rows = [(dt.date(2023, 3, 1), "D", "1", 10), (dt.date(2023, 3, 5), "D", "1", 20), (dt.date(2025, 3, 9), "D", "1", 50)]
    df = spark.createDataFrame(rows, "date date, district string, pincode string, load long")
    assert bio.seasonal_forecast(df).first().predicted_monthly_load == 40


def test_allocation_rounds_each_part(spark):
    shares = spark.createDataFrame([("a", "1", 0.5), ("b", "2", 0.5)], "district string, pincode string, share double")
    peak = spark.createDataFrame([(dt.date(2026, 1, 1), 5.0)], "peak_date date, peak double")
    assert sorted(r[2] for r in fc.allocate_peak_load(shares, peak).collect()) == [2, 2]


@pytest.mark.parametrize("u,total,hour,conc", [(433849.0677, 433849, 78093, 108.5),
                                               (128268963.8751, 128268964, 23088413, 32067.2)])
def test_capacity_rounding_is_last(spark, u, total, hour, conc):
    r = fc.capacity_metrics(spark.createDataFrame([(u,)], "u double")).first()
    assert (r.pred_total, r.pred_peak_hour, r.est_max_concurrent) == (total, hour, conc)


def test_spike_and_drop_earliest_tie(spark):
    daily = spark.createDataFrame([(dt.date(2025, 1, 2), 5), (dt.date(2025, 1, 1), 5), (dt.date(2025, 1, 3), 1)],
                                  "date date, total long")
    got = {r.kind: (r.date, r.total) for r in bio.spike_and_drop(daily).collect()}
    assert got == {"spike": (dt.date(2025, 1, 1), 5), "drop": (dt.date(2025, 1, 3), 1)}


def test_pincode_enrolment_and_thresholds(spark):
    rows = [(dt.date(2024, 9, 2), "S", "D", "1", 0, 4, 0), (dt.date(2025, 9, 2), "S", "D", "1", 0, 6, 0),
            (dt.date(2025, 9, 3), "S", "D", "2", 0, 20, 0), (dt.date(2025, 8, 3), "S", "D", "2", 0, 99, 0),
            (dt.date(2025, 9, 3), "s", "D", "3", 0, 7, 0)]
    df = spark.createDataFrame(rows, "date date, state string, district string, pincode string, "
                                     "age_0_5 int, age_5_17 int, age_18_greater int")
    per_pin = enr.pincode_enrolment(df, "S", "D")
    assert {r.pincode: r.enrollment for r in per_pin.collect()} == {"1": 10, "2": 20}
    th = enr.service_thresholds(per_pin.withColumn("state", F.lit("S")).withColumn("district", F.lit("D"))).first()
    assert th.mu == 15 and th.sigma == pytest.approx(7.0711, abs=1e-4) and th.low_thresh == pytest.approx(7.9289, abs=1e-4)


def test_wide_seasonal_matrix(spark):
    seasonal = spark.createDataFrame([(3, "D", "1", 5.0), (1, "D", "1", 9.0), (4, "E", "2", 2.0)],
                                     "month int, district string, pincode string, predicted_monthly_load double")
    top = bio.top_annual_spots(seasonal, 2)
    assert [r.spot_label for r in top.collect()] == ["D (1)", "E (2)"]
    assert bio.top_spot_months(seasonal, top).count() == 3
    wide = bio.seasonal_matrix_wide(bio.seasonal_matrix(seasonal, top)).collect()
    assert wide[0]["3"] == 5.0 and wide[0]["4"] == 0.0 and "1" not in wide[0].asDict()


def test_days_behind_delivery_across_buckets(spark):
    from enumera.operators.quality import days_behind_delivery, resent_copies
    days = [10, 12, 11, 30, 5, None, 31, 29]
    df = spark.createDataFrame([(i, "a.csv" if i < 4 else "b.csv", d) for i, d in enumerate(days)],
                               "row_id long, source_file string, d int")
    for width in (1, 3, 1 << 20):
        got = {r.row_id: r.days_late for r in days_behind_delivery(df, F.col("d"), bucket_rows=width).collect()}
        assert got == {0: 0, 1: 0, 2: 1, 3: 0, 4: 25, 5: None, 6: 0, 7: 2}
    copies = spark.createDataFrame([(1, "a", "x", 1), (2, "a", "x", 1), (3, "b", "x", 1), (4, "b", "y", None),
                                    (5, "b", "y", None)], "row_id long, source_file string, k string, v int")
    got = {r.source_file: (r.rows, r.resent_copies) for r in resent_copies(copies, ["k", "v"], "t").collect()}
    assert got == {"a": (2, 1), "b": (3, 2)}


def test_exact_quantiles_match_numpy_at_any_accuracy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    a = rng.integers(0, 50, 3000).astype(float)
    b = rng.normal(0, 1, 1001)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for accuracy in (50, 1000, 100_000):
        got = {r.g: (r.q0, r.q1, r.q2) for r in profile.exact_quantiles(df, "g", "v", accuracy=accuracy).collect()}
        for name, vals in (("a", a), ("b", b), ("c", np.array([4.0]))):
            assert got[name] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))
        assert "d" not in got


def test_exact_quantiles_of_short_columns(spark):
    import numpy as np
    columns = {n: np.random.default_rng(n).normal(size=n) for n in range(1, 30)}
    df = spark.createDataFrame([(n, float(v)) for n, vals in columns.items() for v in vals], "g int, v double")
    probs = (0.0, 0.1, 0.5, 0.95, 1.0)
    got = {r.g: tuple(r)[1:] for r in profile.exact_quantiles(df, "g", "v", probs).collect()}
    assert all(got[n] == pytest.approx(tuple(np.quantile(vals, probs))) for n, vals in columns.items())


def test_exact_quantiles_split_a_dominant_value(spark):
    import numpy as np
    vals = [0.0] * 2000 + [float(i) for i in range(1, 500)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = profile.exact_quantiles(df, "g", "v", accuracy=100).first()
    assert (got.q0, got.q1, got.q2) == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))
