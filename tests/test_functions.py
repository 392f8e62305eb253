"""Column expressions on hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions.convert import integer_text_to_long, millis_text_to_timestamp, to_text
from postpulse.functions.dates import is_real_datetime, is_real_day, previous_day_text
from postpulse.functions.searchquery import clauses, is_supported
from postpulse.functions.text import (clean_text, code_points, hashtag_tag, link_host,
                                      list_text_elements, mentions, word_tokens)


# Texts, handles, addresses and links below are made up for the test.


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,clean", [
    ("@a_1 hi @b there", "hi  there"),
    ("mail bob@example.com", "mail bob.com"),
    ("@josé hola", "é hola"),
    ("@日本 x", "@日本 x"),
    ("@ x", "@ x"),
    ("@only", ""),
    ("　\n  a  b\t ", "a  b"),
    (" x ", "x"),
])
def test_clean_text(spark, text, clean):
    assert one(spark, text, clean_text) == clean


def test_code_points_count_characters_not_bytes(spark):
    assert one(spark, "a😀é", code_points) == 3


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("-3", -3), ("+4", 4), ("12.0", None), ("nan", None), ("None", None), ("", None),
    (" 5", None), ("99999999999999999999", None),
])
def test_integer_text(spark, text, value):
    assert one(spark, text, integer_text_to_long) == value


@pytest.mark.parametrize("text,value", [
    ("1629072000000.0", dt.datetime(2021, 8, 16)),
    ("1.629072E12", dt.datetime(2021, 8, 16)),
    ("1629072000000.5", dt.datetime(2021, 8, 16, 0, 0, 0, 1000)),
    ("-1.5", dt.datetime(1969, 12, 31, 23, 59, 59, 998000)),
    ("nan", None), ("inf", None), ("None", None), (None, None),
])
def test_millis_text_rounds_half_away_from_zero(spark, text, value):
    assert one(spark, text, millis_text_to_timestamp) == value


@pytest.mark.parametrize("query,ok", [
    ("vaelor vexa", True), ("vaelor (orrin OR orry)", True), ("vaelor  lumeo", True), ("(a)", True),
    ('vaelor "vexa lore"', False), ("vaelor tamsk -spoiler", False), ("", False), ("   ", False),
    (None, False), ("a (b or c)", False), ("a (b OR)", False),
])
def test_supported_syntax(spark, query, ok):
    assert one(spark, query, is_supported) is ok


def test_clauses_lower_case_words(spark):
    assert one(spark, "Game (Click OR tap)", clauses) == [["game"], ["click", "tap"]]


def test_tokens_are_whole_unicode_words(spark):
    assert one(spark, "Game TAP! #Vexa vexas café_2 日本語", word_tokens) == \
        ["game", "tap", "vexa", "vexas", "café_2", "日本語"]


def test_mentions_and_tags(spark):
    assert one(spark, "hi @Bob and @x_1, mail a@b.c @", mentions) == ["bob", "x_1", "b"]
    assert one(spark, "['#a', ' #B ', '#', 'c']", list_text_elements) == ["#a", " #B ", "#", "c"]
    assert one(spark, " #Vaelor ", hashtag_tag) == "vaelor"


@pytest.mark.parametrize("url,host", [
    ("https://www.Example.com/a?b", "example.com"), ("http://lnk.example:80/x", "lnk.example"),
    ("ftp://h#frag", "h"), ("no-scheme.example/path", None),
])
def test_link_host(spark, url, host):
    assert one(spark, url, link_host) == host


def test_dates(spark):
    assert one(spark, "2026-02-28", is_real_day) is True
    assert one(spark, "2026-02-30", is_real_day) is False
    assert one(spark, "01/04/2026", is_real_day) is False
    assert one(spark, "2026-03-01 24:00:00", is_real_datetime) is False
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    assert df.select(previous_day_text(F.col("d"))).first()[0] == "2024-02-29"


def test_nested_values_as_compact_json(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("v", T.ArrayType(T.StructType([
        T.StructField("screen_name", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType())])))])
    df = spark.createDataFrame([([("a", None, "1")],)], schema)
    out = df.select(to_text(F.col("v"), schema["v"].dataType)).first()[0]
    assert out == '[{"screen_name":"a","name":null,"id":"1"}]'
