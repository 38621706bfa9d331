import datetime as dt

import pytest
from pyspark.sql import functions as F

from enumera.functions.dates import parse_day_first, parse_day_first_strict, parse_mixed
from enumera.functions.numbers import lenient_double, ratio_or_inf, round_half_even
from enumera.functions.text import collapse_ws, py_strip, py_title


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


@pytest.mark.parametrize("raw", ["k.v. rangareddy", "janjgir-champa", "3rd  x", "o'NEIL", "hello\tworld",
                                 "ÉLAN vital", "", "a1b2", "jammu & kashmir"])
def test_py_title_matches_python(spark, raw):
    got = one_column(spark, [raw]).select(py_title("v")).first()[0]
    assert got == raw.title()


def test_py_title_keeps_null(spark):
    assert one_column(spark, [None]).select(py_title("v")).first()[0] is None


@pytest.mark.parametrize("raw", ["\tORISSA ", "  a b  ", "\n\x0bx\x1c", "plain"])
def test_py_strip_matches_python(spark, raw):
    assert one_column(spark, [raw]).select(py_strip("v")).first()[0] == raw.strip()


def test_collapse_ws(spark):
    assert one_column(spark, ["a \t b\n\nc"]).select(collapse_ws("v")).first()[0] == "a b c"


def test_lenient_double(spark):
    values = ["10", " 3.5 ", "2e3", "-4", "abc", "NA", "1,204", "", None, "1.5d", "Infinity", ".5", "7.",
              "\t8\u00a0", " - 1"]
    got = [r[0] for r in one_column(spark, values).select(lenient_double("v")).collect()]
    assert got == [10.0, 3.5, 2000.0, -4.0, None, None, None, None, None, None, None, 0.5, 7.0, 8.0, None]


def test_day_first_dates(spark):
    values = ["01-03-2025", "1-4-2025", "31-02-2025", "2025", "2025-03-01", "01/03/2025", None, "01-01-20250"]
    got = [r[0] for r in one_column(spark, values).select(parse_day_first("v")).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 4, 1), None, None, None, None, None, None]


def test_mixed_dates_day_first_and_month_first(spark):
    df = one_column(spark, ["02-09-2025", "2025-09-02", "02/09/2025", "13-09-2025"])
    assert [r[0] for r in df.select(parse_mixed("v")).collect()] == [dt.date(2025, 9, 2)] * 3 + [dt.date(2025, 9, 13)]
    assert df.select(parse_mixed("v", dayfirst=False)).first()[0] == dt.date(2025, 2, 9)


def test_strict_dates_fail_on_bad_value(spark):
    with pytest.raises(Exception, match="invalid date"):
        one_column(spark, ["01-03-2025", "31-02-2025"]).select(parse_day_first_strict("v")).collect()


def test_round_half_even(spark):
    df = one_column(spark, [2.5, 3.5, -2.5, 1.015, 433849.0677], "double")
    assert [r[0] for r in df.select(round_half_even("v")).collect()] == [2.0, 4.0, -2.0, 1.0, 433849.0]
    assert df.select(round_half_even(F.lit(0.125), 2)).first()[0] == 0.12


def test_ratio_or_inf(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio_or_inf("a", "b")).collect()]
    assert got == [float("inf"), None, 1.5]


def test_scale_conf_sizes_partitions():
    from enumera.session import scale_conf
    conf = scale_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert int(scale_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 16
