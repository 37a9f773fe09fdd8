"""Column expressions on small rows built here, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions import text as tx


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,expected",
    [
        (" a  b  ", ["", "a", "", "b"]),
        ("hello me you her", ["hello", "me", "you", "her"]),
        ("", [""]),
        ("   ", []),
        ("a\tb c", ["a\tb", "c"]),
        ("  x", [" ", "x"]),
    ],
)
def test_split_on_space_keeps_leading_and_inner_empty_pieces(spark, line, expected):
    assert one(spark, tx.split_on_space, line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [
        (" a \t b  ", ["", "a", "b"]),
        ("hadoop spark # hadoop", ["hadoop", "spark", "#", "hadoop"]),
        ("hi! !", ["hi!", "!"]),
        ("", [""]),
        (" \t ", []),
        ("a　b", ["a　b"]),
    ],
)
def test_split_on_whitespace_runs(spark, line, expected):
    assert one(spark, tx.split_on_whitespace, line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [(None, False), ("", False), ("\t", False), ("　", False), ("   ", False),
     ("\x1c", False), (" ", True), (" ", True), ("x", True), ("  x ", True)],
)
def test_non_blank_uses_java_white_space(spark, line, expected):
    assert one(spark, tx.is_non_blank, line) is expected


@pytest.mark.parametrize(
    "line,expected",
    [("", True), ("\t 　", True), (" ", True), ("\x1f", True), ("a", False)],
)
def test_blank_of_any_kind(spark, line, expected):
    assert one(spark, tx.is_blank_any, line) is expected


def test_split_fields_ignores_white_space_at_both_ends(spark):
    line = " \t00:00:20\t0011\t[q r]\t1 2\turl\r"
    assert one(spark, tx.split_fields, line) == ["00:00:20", "0011", "[q", "r]", "1", "2", "url"]


@pytest.mark.parametrize(
    "value,ok",
    [("0", True), ("+5", True), ("-5", True), ("007", True), ("2147483647", True),
     ("2147483648", False), ("-2147483648", True), ("-2147483649", False), ("3x", False),
     ("-", False), ("", False), ("1.0", False), ("99999999999", False)],
)
def test_int32_fields(spark, value, ok):
    assert one(spark, tx.is_int32, value) is ok


@pytest.mark.parametrize(
    "value,ok",
    [("00:00:00", True), ("23:59:59", True), ("24:00:00", False), ("9:05:01", False),
     ("12:60:00", False), ("12:00:60", False), ("12:00:00x", False)],
)
def test_clock_time(spark, value, ok):
    assert one(spark, tx.is_clock_time, value) is ok


def test_brackets_minutes_and_days(spark):
    assert one(spark, tx.strip_brackets, "[a[b]c]") == "abc"
    assert one(spark, tx.minute_of_day, "13:42:07") == "13:42"
    assert one(spark, tx.hour_of_day, "13:42:07") == "13"
    assert str(one(spark, tx.day_in_path, "querylog/2026-11-05/p000-00.log")) == "2026-11-05"
    assert one(spark, tx.day_in_path, "elsewhere/file.log") is None


@pytest.mark.parametrize(
    "url,host",
    [("www.Example.com/a", "www.example.com"), ("HTTP://Host.example:8080/x", "host.example"),
     ("m.site.example?q=1", "m.site.example"), ("a.example#frag", "a.example"), ("", "")],
)
def test_url_host(spark, url, host):
    assert one(spark, tx.url_host, url) == host
