"""Column rules on hand-worked inputs (including awkward ones)."""

import pytest
from pyspark.sql import functions as F

from millrace.functions.numeric import percent, round_to_step
from millrace.functions.rules import (
    alias_key,
    bucketize,
    case_map,
    game_winner,
    tiered_fee,
    total_outcome,
    week_code,
)
from millrace.functions.text import canonicalize_surface, parse_grouped_int, split_name, strip_outer


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_tiered_fee(spark):
    got = one(spark, tiered_fee("a"), [(105,), (1000,), (1001,), (5000,), (10000,), (0,), (-50,), (None,)], "a int")
    assert got == [11, 100, 100, 420, 720, 0, -5, None]


def test_tiered_fee_is_monotonic(spark):
    stakes = list(range(-20, 12000, 7))
    got = one(spark, tiered_fee("a"), [(s,) for s in stakes], "a int")
    assert all(x <= y for x, y in zip(got, got[1:]))


def test_week_code(spark):
    rows = [("1", 2023), ("17", 2020), ("Wildcard", 2020), ("Wildcard", 2021), ("Superbowl", 2023), ("123", 2019)]
    assert one(spark, week_code("w", "s"), rows, "w string, s int") == ["01", "17", "18", "19", "22", "123"]


def test_alias_key(spark):
    rows = [("202301-LVR-JAX",), ("202201-LVR-JAX",), (None,)]
    assert one(spark, alias_key("k"), rows, "k string") == ["202301-LV-JAC", "202201-LVR-JAX", None]


def test_total_outcome_and_winner(spark):
    rows = [(24, 20, 43.5), (24, 20, 44.0), (24, 20, 44.5), (24, 20, None)]
    df = spark.createDataFrame(rows, "h int, a int, l double")
    assert [r[0] for r in df.select(total_outcome("h", "a", "l")).collect()] == ["over", "push", "under", "push"]
    assert [r[0] for r in df.select(game_winner("h", "a")).collect()] == ["home"] * 4


def test_surface_and_capacity(spark):
    rows = [("Grass, Bermuda", "76,416"), ("AstroTurf", "n/a"), ("turf", None), (None, "approx. 70000"), ("A Turf", " 65000 ")]
    df = spark.createDataFrame(rows, "s string, c string")
    assert [r[0] for r in df.select(canonicalize_surface("s")).collect()] == ["Grass", "FieldTurf", "turf", None, "FieldTurf"]
    assert [r[0] for r in df.select(parse_grouped_int("c")).collect()] == [76416, 0, 0, 0, 65000]


def test_split_name(spark):
    rows = [("Ann Marie Lee",), ("Kit",), (" Lead",), ("Two  Spaces",)]
    first, last = split_name("n")
    got = spark.createDataFrame(rows, "n string").select(first, last).collect()
    assert [tuple(r) for r in got] == [("Ann", "Lee"), ("Kit", "Kit"), ("", "Lead"), ("Two", "Spaces")]


def test_bucketize_and_case_map(spark):
    labels = ("Under $50K", "$50-$100K", "$100-$150K", "Over $150K")
    rows = [(49999,), (50000,), (150000,), (None,), (-3,)]
    got = one(spark, bucketize("x", (50000, 100000, 150000), labels), rows, "x int")
    assert got == ["Under $50K", "$50-$100K", "Over $150K", None, "Under $50K"]
    threat = {"orge": 0.1, "troll": 0.2, "squirrel": 0.01, "none": 0.0}
    got = one(spark, case_map("g", threat, 0.0), [("troll",), ("Troll",), (None,)], "g string")
    assert got == [0.2, 0.0, 0.0]


def test_round_to_half_even(spark):
    got = one(spark, round_to_step("x", 0.5), [(2.25,), (2.75,), (1.1,), (None,)], "x double")
    assert got == [2.0, 3.0, 1.0, None]


def test_percent_rounds_half_away(spark):
    rows = [(1, 8), (1, 3), (2, 3), (5, 0), (-1, 8)]
    got = one(spark, percent(F.col("a"), F.col("b")), rows, "a long, b long")
    assert got == [12.5, 33.33, 66.67, None, -12.5]
    # 100 * 1 / 16 = 6.25 exactly: two places keep it; 1/1600 * 100 = 0.0625 rounds to 0.06
    assert one(spark, percent(F.col("a"), F.col("b")), [(1, 1600), (3, 1600)], "a long, b long") == [0.06, 0.19]


@pytest.mark.parametrize("text,expected", [("  a\t\r", "a"), ("\tb c ", "b c"), ("", "")])
def test_strip_outer(spark, text, expected):
    assert one(spark, strip_outer("t"), [(text,)], "t string") == [expected]
