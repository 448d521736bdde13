from datetime import date, datetime

from pyspark.sql import functions as F

from marketlens.functions import clip, parse_time, period_label, period_start, ratio_or_zero, title_case, whole_days


def test_parse_time_strict(spark):
    rows = [("2022-01-31 10:00:00",), ("0000-00-00 00:00:00",), ("31-01-2022 10:00:00",),
            ("2022-13-01 00:00:00",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_time("s")).collect()]
    assert got == [datetime(2022, 1, 31, 10), None, None, None, None, None]
    assert dict(spark.createDataFrame(rows, "s string").select(parse_time("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_whole_days_floors(spark):
    rows = [("2022-01-02 07:00:00", "2022-01-02 00:00:00"),  # 7 hours late -> 0
            ("2022-01-01 10:00:00", "2022-01-02 00:00:00"),  # 14 hours early -> -1
            ("2022-01-11 00:00:00", "2022-01-01 00:00:00"),
            (None, "2022-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(whole_days(parse_time("a"), parse_time("b"))).collect()]
    assert got == [0, -1, 10, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (400.0,), (None,), (3.0,)], "x double")
    assert [r[0] for r in df.select(clip("x", 0, 365)).collect()] == [0, 365, None, 3.0]


def test_title_case_letter_runs(spark):
    rows = [("d'oeste",), ("campo monu-mirim",), (" SAO PAULO  ",), ("roce-açu",), ("são joão",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(title_case("c")).collect()]
    assert got == ["D'Oeste", "Campo Monu-Mirim", "Sao Paulo", "Roce-Açu", "São João"]


def test_period_labels(spark):
    df = spark.createDataFrame([(datetime(2022, 2, 2, 13, 0),)], "t timestamp_ntz")
    row = df.select(
        *[period_label(period_start("t", p), p).alias(p) for p in "DWMQ"],
        period_start("t", "W").alias("monday"),
    ).first()
    assert row["D"] == "2022-02-02"
    assert row["W"] == "2022-01-31/2022-02-06"
    assert row["M"] == "2022-02"
    assert row["Q"] == "2022Q1"
    assert row["monday"] == date(2022, 1, 31)


def test_ratio_or_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(ratio_or_zero("n", "d")).collect()] == [0.0, 0.0, 1.5]
    assert df.select(F.lit(1)).count() == 3
