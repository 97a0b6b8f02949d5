"""Edge cases of parsing, patterns, tokens, cleaning order, null keys and ties."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starcast.functions.numbers import parse_installs, parse_number, parse_whole
from starcast.functions.stats import chart_bin_center, rmse, round_half_even_exact
from starcast.functions.text import genre_tokens, installs_letter_or_comma_led, size_letter_led, type_has_nan
from starcast.operators.audit import catalog_audit
from starcast.operators.clean import clean_catalog, cleaning_funnel
from starcast.operators.tuning import best_lambda
from tests.listings import listing_rows


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", StringType())]))


def test_number_parsing(spark):
    df = _texts(spark, ["159", "3.0M", "1d", "NaN", None, " 4", "4.5\n", "+.5", "12.", "12.0", "12.5"])
    rows = df.select(parse_number("x").alias("d"), parse_whole("x").alias("w")).collect()
    d = [r.d for r in rows]
    assert d[0] == 159.0 and d[1] is None and d[2] is None and math.isnan(d[3]) and d[4] is None
    assert d[5] is None and d[6] is None and d[7] == 0.5 and d[8] == 12.0
    assert [r.w for r in rows][8:] == [12, 12, None]


def test_installs_parsing(spark):
    df = _texts(spark, ["10,000+", "1,000,000,000+", "0", "Free", None, "5/6"])
    assert [r[0] for r in df.select(parse_installs("x")).collect()] == [10000, 1000000000, 0, None, None, 56]


def test_patterns(spark):
    df = _texts(spark, ["Varies", "_x", "[a", "12M", None, ",5", "a1"])
    rows = df.select(size_letter_led("x"), installs_letter_or_comma_led("x"), type_has_nan("x")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, True]
    assert [r[1] for r in rows] == [True, False, False, False, False, True, True]


def test_genre_tokens(spark):
    df = _texts(spark, ["Art & Design;Pretend Play", ";Art;", None, "Música;Ação"])
    rows = [r[0] for r in df.select(genre_tokens("x")).collect()]
    assert rows == [["Art", "Design", "Pretend", "Play"], ["", "Art", ""], [None], ["Música", "Ação"]]


def test_first_rated_row_wins(spark):
    df = listing_rows(spark, [("A", "NaN", 1), ("A", "4.1", 2), ("A", "3.0", 3), ("B", "4.0", 4), ("B", "4.0", 4)])
    out = {r.app: (r.row_id, r.rating) for r in clean_catalog(df).collect()}
    assert out == {"A": (2, 4.1), "B": (4, 4.0)}


def test_null_app_is_one_app_and_funnel(spark):
    df = listing_rows(spark, [(None, "4.0", 1), (None, "3.0", 2), ("C", "2.0", 3)])
    assert sorted((r.app or "", r.row_id) for r in clean_catalog(df).collect()) == [("", 1), ("C", 3)]
    funnel = {r.stage: r.n for r in cleaning_funnel(df).collect()}
    assert funnel == {"raw": 3, "after_malformed": 3, "after_unrated": 3, "repeated_apps": 1, "clean": 2}


def test_nothing_malformed_keeps_everything(spark):
    df = listing_rows(spark, [("A", "4.0", 1), ("B", "4.0", 2)], type_=None)
    assert clean_catalog(df).count() == 2
    audit = {r.check: r.n for r in catalog_audit(df).collect()}
    assert audit["type_contains_nan"] == 0 and audit["rows"] == 2


def test_rmse_is_null_with_a_missing_prediction(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, None)], "y double, p double")
    assert df.agg(rmse("y", "p")).first()[0] is None
    assert math.isclose(df.limit(1).agg(rmse("y", "p")).first()[0], 0.5)


def test_tied_minimum_takes_smallest_lambda(spark):
    curve = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0), (0.0, 3.0), (3.0, None)], "lam double, rmse double")
    assert best_lambda(curve) == (1.0, 1.0)


def test_bin_centers(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (0.26,)], "x double")
    got = [r[0] for r in df.select(chart_bin_center(F.col("x"), 0.5)).collect()]
    assert got == [0.0, 0.5, 1.0, 0.5]
    assert [r[0] for r in df.select(chart_bin_center(F.col("x"), 0.0)).collect()] == [0.0, 0.5, 1.0, 0.26]


def test_sort_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "v int")
    assert [r.v for r in df.orderBy(F.col("v").asc_nulls_last()).collect()] == [1, 2, None]


def test_half_even_rounding_on_exact_value(spark):
    import decimal
    import random

    values = [4.25, 4.35, 4.45, 0.05, 2.5, 3.0, -4.35, 4.349999, 1e-9, 123456.75] + [
        round(random.Random(i).uniform(0, 6), 3) for i in range(300)
    ] + [n / d for n in range(1, 120) for d in (2, 4, 8, 20, 40)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("v"), 1)).collect()]
    want = [float(decimal.Decimal(v).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)) for v in values]
    assert got == want
    assert got[0] == 4.2 and got[1] == 4.3
