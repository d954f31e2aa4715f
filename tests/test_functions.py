"""Column functions: ISO 8601 parsing, exact percentages, name-based ids and labels."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playlake.functions import labels
from playlake.functions.keys import surrogate_key, uuid5_dns
from playlake.functions.numeric import capped_ratio, pct, round_div, uncapped_ratio
from playlake.functions.timeparse import iso_instant, iso_outcome, iso_wall_clock


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T23:30:00-03:00", "valid"),
        ("2024-01-01T10:00:00.123456Z", "valid"),
        ("2024-01-01 10:00", "valid"),
        ("2024-01-01", "valid"),
        ("2024", "invalid"),
        ("2024-1-1", "invalid"),
        ("2024-02-30T00:00:00", "invalid"),
        ("2024-01-06T10:00:00+0300x", "invalid"),
        ("2024-01-01T24:00:00", "invalid"),
        ("2024-01-01T10:00:60", "invalid"),
        ("yesterday", "invalid"),
        ("", "absent"),
        (None, "absent"),
    ],
)
def test_iso_outcome(spark, text, expected):
    assert one(spark, iso_outcome(F.col("v")), text) == expected


def test_wall_clock_ignores_offset_and_instant_applies_it(spark):
    text = "2024-01-01T23:30:00-03:00"
    assert one(spark, iso_wall_clock(F.col("v")), text) == dt.datetime(2024, 1, 1, 23, 30)
    instant = one(spark, F.date_format(iso_instant(F.col("v")), "yyyy-MM-dd HH:mm"), text)
    assert instant == "2024-01-02 02:30"


def test_pct_rounds_half_away_from_zero_exactly(spark):
    rows = spark.createDataFrame(
        [(201, 20000), (23, 160), (-23, 160), (1, 3), (5, 0), (None, 4), (2, 8)], "n bigint, d bigint"
    ).select(pct("n", "d").alias("p")).collect()
    assert [r.p for r in rows] == [
        Decimal("1.01"), Decimal("14.38"), Decimal("-14.38"), Decimal("33.33"), None, None, Decimal("25.00")
    ]


def test_round_div_two_places(spark):
    rows = spark.createDataFrame([(90000, 60000), (1, 8), (7, 3)], "n bigint, d bigint").select(
        round_div("n", "d", 2).alias("q")
    ).collect()
    assert [float(r.q) for r in rows] == [1.5, 0.13, 2.33]


def test_ratios(spark):
    df = spark.createDataFrame([(0, 100), (200, 100), (50, 0), (None, 10)], "p bigint, d bigint")
    capped = [r.c for r in df.select(capped_ratio("p", "d").alias("c")).collect()]
    raw = [r.c for r in df.select(uncapped_ratio("p", "d").alias("c")).collect()]
    assert capped == [None, 1.0, None, None]
    assert raw == [0.0, 2.0, None, None]


def test_uuid5_matches_known_id(spark):
    got = one(spark, uuid5_dns(F.col("v")), "Banda Á::Canção 1")
    assert got == "7da82ec7-39c4-5a47-8462-bb2443a85b24"


def test_uuid5_matches_python(spark):
    import uuid

    names = ["a::b", "Ária::Ó", "x" * 300]
    df = spark.createDataFrame([(n,) for n in names], "v string").select("v", uuid5_dns(F.col("v")).alias("u"))
    for r in df.collect():
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_DNS, r.v))


def test_surrogate_key_is_md5_and_keeps_null(spark):
    import hashlib

    assert one(spark, surrogate_key(F.col("v")), "user_1") == hashlib.md5(b"user_1").hexdigest()
    assert one(spark, surrogate_key(F.col("v")), None) is None


def test_duration_and_energy_bands(spark):
    durs = spark.createDataFrame([(179999,), (180000,), (300000,), (300001,), (None,)], "v bigint")
    assert [r.r for r in durs.select(labels.duration_category(F.col("v")).alias("r")).collect()] == [
        "Curta (<3min)", "Média (3-5min)", "Média (3-5min)", "Longa (>5min)", "Longa (>5min)"
    ]
    energy = spark.createDataFrame([(0.4,), (0.7,), (0.701,), (None,)], "v double")
    assert [r.r for r in energy.select(labels.energy_category(F.col("v")).alias("r")).collect()] == [
        "Baixa Energia", "Média Energia", "Alta Energia", "Baixa Energia"
    ]


def test_user_segments(spark):
    plays = spark.createDataFrame([(100,), (101,), (1000,), (1001,)], "v bigint")
    assert [r.r for r in plays.select(labels.user_segment(F.col("v")).alias("r")).collect()] == [
        "Casual User", "Active User", "Active User", "Power User"
    ]


def test_completion_type_and_part_of_day(spark):
    df = spark.createDataFrame(
        [(29999, 300000), (30000, 120000), (100000, 300000), (None, 120000)], "p bigint, d bigint"
    )
    got = [r.t for r in df.select(labels.completion_type(F.col("p"), F.col("d")).alias("t")).collect()]
    assert got == ["Skip", "Partial", "Partial", "Full"]
    hours = spark.createDataFrame([(5,), (6,), (11,), (12,), (17,), (18,), (23,), (0,)], "h int")
    got = [r.t for r in hours.select(labels.time_of_day(F.col("h")).alias("t")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]
