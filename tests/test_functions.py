"""Column functions: CSV splitting, byte-width cuts, blanks, conversions, hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coursetrack.functions.convert import to_date, to_epoch_timestamp, to_int, to_long
from coursetrack.functions.text import blank_to_null, csv_fields, csv_unquote, cut_utf8
from coursetrack.functions.time import hour_boundaries_crossed


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_csv_fields_split_outside_quotes(spark):
    cases = {
        'a,"b,c",,"x""y"': ["a", '"b,c"', "", '"x""y"'],
        "": [""],
        ",": ["", ""],
        ",x": ["", "x"],
        "a,": ["a", ""],
        '"two\nlines",1': ['"two\nlines"', "1"],
    }
    for record, expected in cases.items():
        assert _one(spark, csv_fields(F.col("s")), record) == expected, record


def test_csv_fields_unpaired_quote_is_malformed(spark):
    assert _one(spark, csv_fields(F.col("s")), 'abc,"de') is None


def test_csv_unquote(spark):
    assert _one(spark, csv_unquote(F.col("s")), '"comma, and ""quote"""') == 'comma, and "quote"'
    assert _one(spark, csv_unquote(F.col("s")), "plain") == "plain"
    assert _one(spark, csv_unquote(F.col("s")), '""') == ""


def test_cut_utf8_keeps_whole_characters(spark):
    cut = cut_utf8(F.col("s"))
    assert len(_one(spark, cut, "a" * 255 + "é").encode()) == 255
    assert len(_one(spark, cut, "a" * 253 + "\U0001F600").encode()) == 253
    assert len(_one(spark, cut, "é" * 200).encode()) == 256
    assert _one(spark, cut, "short") == "short"
    assert _one(spark, cut, None) is None


def test_blank_to_null(spark):
    b = blank_to_null(F.col("s"))
    for blank in ["", "   ", "\t\n\r\x0b\x0c", "  "]:
        assert _one(spark, b, blank) is None
    assert _one(spark, b, " x ") == " x "


def test_integer_and_time_conversions(spark):
    assert _one(spark, to_long(F.col("s")), "-12") == -12
    for bad in ["2.0", "1e2", "three", " 1", "9223372036854775808"]:
        assert _one(spark, to_long(F.col("s")), bad) is None, bad
    assert _one(spark, to_int(F.col("s")), "2147483648") is None
    assert _one(spark, to_epoch_timestamp(F.col("s")), "1546300800123") == dt.datetime(2019, 1, 1, 0, 0, 0, 123000)
    assert _one(spark, to_epoch_timestamp(F.col("s")), "9223372036854775807") is None
    assert _one(spark, to_epoch_timestamp(F.col("s")), "2019-01-01") is None
    assert _one(spark, to_date(F.col("s")), "2019-02-03") == dt.date(2019, 2, 3)
    for bad in ["2019-02-30", "2019-2-3", "2019-01-05 junk"]:
        assert _one(spark, to_date(F.col("s")), bad) is None, bad


def test_hour_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 10, 59), dt.datetime(2019, 1, 1, 11, 1)),
         (dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 2, 2, 0)),
         (dt.datetime(2019, 1, 1, 11, 1), dt.datetime(2019, 1, 1, 10, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(hour_boundaries_crossed(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 26, -1]
