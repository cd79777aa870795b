"""Per-row cleaning rules on small hand-built inputs (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.calendar import calendar_attributes, parse_mdy, utc_date
from salesmart.functions.keys import surrogate_key
from salesmart.functions.money import currency_name, parse_price, resolve_currency_code
from salesmart.functions.text import coalesce_non_blank, is_blank, normalize_id, scrub_markers, url_host, utrim

YEN = "￥"
KWD = "د.ك.‏"


def one(spark, expr, *values, schema):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).collect()[0].r


PRICES = [
    ("12,300", YEN, Decimal("12300.00")),
    ("12,300.00", YEN, Decimal("12300.00")),
    ("12,300", "€", None),
    ("880", YEN, None),
    ("61٫50", "د.إ", Decimal("61.50")),
    ("1'234.50", "CHF", Decimal("1234.50")),
    ("1.234,50", "€", Decimal("1234.50")),
    ("  1.234,50 ", "€", Decimal("1234.50")),
    (" 1234,50　", "€", Decimal("1234.50")),
    ("1,234.50", "$", Decimal("1234.50")),
    ("-5.00", "$", Decimal("-5.00")),
    ("12.5", "$", None),
    ("12.345", "$", None),
    ("", "$", None),
    (None, "$", None),
    ("N/A", "$", None),
    ("1 234,50", "€", None),
    ("1,234٫50", "€", None),
]


@pytest.mark.parametrize("text,symbol,expected", PRICES)
def test_price_formats(spark, text, symbol, expected):
    got = one(spark, parse_price(F.col("t"), F.col("s")), text, symbol, schema="t string, s string")
    assert got == expected


def test_strict_prices_fail_on_unparseable_text(spark):
    df = spark.createDataFrame([("1 234,50", "€")], "t string, s string")
    with pytest.raises(Exception):
        df.select(parse_price(F.col("t"), F.col("s"), strict=True)).collect()


CURRENCIES = [
    ("£", "https://www.example.de/", "GBP"),
    ("€", None, "EUR"),
    ("kr", "https://www.example.dk/checkout", "DKK"),
    ("kr", "file:///saved/EXAMPLE.se.html", "SEK"),
    ("kr", "https://www.example.no/", "NOK"),
    ("$", "https://www.example.com/", "USD"),
    ("$", "https://WWW.EXAMPLE.COM.AR/", "ARS"),
    ("$", "https://stage.example.de/glus/x", "USD"),
    ("$", "https://www.example.de/", None),
    ("$", "https://www.example.com:8443/", None),
    (YEN, "https://www.example.jp/", "JPY"),
    (YEN, "https://www.example.cn/", "CNY"),
    ("din.", "https://www.example.rs/", "RSD"),
    (KWD, "https://www.example.com.kw/", "KWD"),
    ("د.ك.", "https://www.example.com.kw/", None),
    ("AU $", None, "AUD"),
    ("USD $", None, "USD"),
    ("PEN S/.", None, "PEN"),
    ("EUR", None, None),
    (None, "https://www.example.com/", None),
]


@pytest.mark.parametrize("symbol,url,expected", CURRENCIES)
def test_currency_rules(spark, symbol, url, expected):
    got = one(spark, resolve_currency_code(F.col("s"), F.col("u")), symbol, url, schema="s string, u string")
    assert got == expected


def test_currency_symbol_fallback_order(spark):
    df = spark.createDataFrame(
        [("£", "€", "$"), (" ", " din.", "€"), (None, None, "€"), ("", "", None)], "item string, seed string, event string"
    )
    got = [r.c for r in df.select(coalesce_non_blank("item", "seed", "event").alias("c")).collect()]
    assert got == ["£", "din.", "€", None]


def test_currency_names(spark):
    df = spark.createDataFrame([("EUR",), ("TRY",), ("XYZ",), (None,)], "c string")
    assert [r.n for r in df.select(currency_name("c").alias("n")).collect()] == [
        "Euro", "Turkish Lira", "Undefined", "Undefined"
    ]


def test_unicode_trim_keeps_direction_marks(spark):
    df = spark.createDataFrame([("  x‏ ",), ("\t",), (None,)], "s string")
    got = [r.t for r in df.select(utrim("s").alias("t")).collect()]
    assert got == ["x‏", "", None]
    assert [r.b for r in df.select(is_blank("s").alias("b")).collect()] == [False, True, True]


@pytest.mark.parametrize(
    "url,host",
    [
        ("https://www.example.de:8443/a b", "www.example.de"),
        ("file:///a.html", None),
        ("https://user:pw@Shop.Example.DE/x?y=1#z", "Shop.Example.DE"),
        ("www.example.it/checkout", "www.example.it"),
        ("http://shop.local/glus/", "shop.local"),
        ("https://www.example.fr?utm=http://other.example", "www.example.fr"),
        (None, None),
    ],
)
def test_url_hosts(spark, url, host):
    assert one(spark, url_host(F.col("u")), url, schema="u string") == host


def test_order_ids_lose_one_trailing_point_zero(spark):
    df = spark.createDataFrame([("100.0",), ("100.00",), ("100",), (None,)], "o string")
    assert [r.o for r in df.select(normalize_id("o").alias("o")).collect()] == ["100", "100.00", "100", None]


def test_error_markers_are_scrubbed(spark):
    df = spark.createDataFrame([("invalid ip",), ("Terror Bay",), ("-",), ("",), (None,), ("Missing",)], "c string")
    assert [r.c for r in df.select(scrub_markers("c").alias("c")).collect()] == [None, None, "-", "", None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("a", "b")], "x string, y string")
    rows = df.select(
        surrogate_key("x", "y").alias("k"), surrogate_key("x", "y", null_as="").alias("k2")
    ).collect()
    assert rows[0].k == rows[2].k and rows[0].k >= 0
    assert rows[1].k is None and rows[1].k2 is not None
    assert rows[0].k != rows[1].k2


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 4),), (dt.date(2020, 1, 5),)], "d date")
    attrs = calendar_attributes("d")
    rows = df.select(*[c.alias(n) for n, c in attrs.items()]).collect()
    sat, sun = rows
    assert (sat.day_of_week, sat.week_of_year, sat.is_weekend, sat.day_name) == (7, 0, True, "Saturday")
    assert (sun.day_of_week, sun.week_of_year, sun.is_weekend, sun.month_name) == (1, 1, True, "January")
    assert sat.date_key == 20200104


def test_dates_and_days(spark):
    df = spark.createDataFrame([("3/31/2020",), ("03/31/2020",), ("2020-05",), ("2/30/2020",)], "t string")
    assert [r.d for r in df.select(parse_mdy("t").alias("d")).collect()] == [
        dt.date(2020, 3, 31), dt.date(2020, 3, 31), None, None
    ]
    ts = spark.createDataFrame([(1585267199,), (1585267200,)], "s long").select(
        utc_date(F.timestamp_seconds("s")).alias("d")
    )
    assert [r.d for r in ts.collect()] == [dt.date(2020, 3, 26), dt.date(2020, 3, 27)]
