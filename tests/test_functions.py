"""Column helpers: rounding, time parsing and calendar parts, quantile definitions, shared folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatpulse.functions import quantiles as Q
from chatpulse.functions.numeric import round_half_up
from chatpulse.functions.timecols import parse_instant, utc_date, utc_hour, utc_weekday
from chatpulse.sources.storage import shared_folder


def test_round_half_up_on_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,), (-0.125,), (12.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    # The scaled value is computed in doubles, as SQL engines do: 2.675 * 100 is exactly 267.5
    # (rounds up) while 1.005 * 100 falls just below 100.5 (rounds down).
    assert got == [0.13, 2.68, 1.0, -0.13, 12.5, None]
    assert df.select(round_half_up("x", 0)).collect()[4][0] == 13.0


def test_parse_instant_formats(spark):
    texts = [
        "2026-06-01T10:00:00.123456+02:00",
        "2026-06-01T10:00:00.123Z",
        "2026-06-01T10:00:00.5",
        "2026-06-01T10:00:00Z",
        "2026-02-30T10:00:00Z",
        "1718000000",
        "not-a-time",
        "2026-06-01 10:00:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_instant("t"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == [
        "2026-06-01 08:00:00.123",
        "2026-06-01 10:00:00.123",
        "2026-06-01 10:00:00.500",
        "2026-06-01 10:00:00.000",
        None,
        None,
        None,
        None,
        None,
    ]


def test_calendar_parts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2026-06-07T23:30:00Z",), ("2026-06-08T00:30:00+02:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(
            utc_date(parse_instant("t")), utc_hour(parse_instant("t")), utc_weekday(parse_instant("t"))
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # 2026-06-07 is a Sunday: weekday 0.
    assert [tuple(r) for r in rows] == [(dt.date(2026, 6, 7), 23, 0), (dt.date(2026, 6, 7), 22, 0)]


def _quantiles(spark, values, q):
    df = spark.createDataFrame([("g", v) for v in values], "k string, lat long")
    hist = df.groupBy("k", "lat").agg(F.count(F.lit(1)).alias("n"))
    ranked = Q.with_running_counts(hist, ["k"], "lat", "n")
    row = ranked.groupBy("k").agg(Q.nearest_rank("lat", q).alias("a"), Q.discrete("lat", q).alias("b")).first()
    return row["a"], row["b"]


def test_two_quantile_definitions(spark):
    assert _quantiles(spark, list(range(1, 11)), 0.5) == (6, 5)
    assert _quantiles(spark, list(range(1, 13)), 0.95) == (11, 12)
    assert _quantiles(spark, [100 * i for i in range(1, 11)], 0.95)[0] == 1000
    assert _quantiles(spark, [7, 7, 7, None], 0.99) == (7, 7)


def test_shared_folder_comes_from_the_session(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
