"""Column expressions: JSON scalars, keys, casts, dates and path times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (batch_time, json_text, last_segment, lenient_amount, lenient_int,
                                 md5_concat, parent_folder, parse_object, scalar_text,
                                 short_us_date, strict_cast, surrogate_key, variant_struct)
from tidewater.functions.json import text_scalar, text_scalar_as_written, text_struct, top_level_keys


def one(df):
    return [tuple(r) for r in df.collect()]


def test_json_scalar_rules(spark):
    rows = [('{"a": {"b": {"c": 1}, "s": "[q]", "t": false, "n": null, "L": [1], "Up": 1}, '
             '"x/y": "v"}',)]
    df = spark.createDataFrame(rows, "j string")
    schema = variant_struct({"a": {"b": None, "s": None, "t": None, "n": None, "L": None,
                                   "missing": None, "up": None}, "x/y": None})
    p = parse_object(F.col("j"), schema)
    got = df.select(p.alias("p")).select(
        scalar_text(F.col("p.a.b")), scalar_text(F.col("p.a.s")), scalar_text(F.col("p.a.t")),
        scalar_text(F.col("p.a.n")), scalar_text(F.col("p.a.L")), scalar_text(F.col("p.a.missing")),
        scalar_text(F.col("p.a.up")), scalar_text(F.col("p.`x/y`")), json_text(F.col("p.a.L")),
        json_text(F.col("p.a.b"))).collect()[0]
    # object, "[q]" string, false, null, array, missing, wrong case, key with '/'
    assert tuple(got) == (None, "[q]", "false", None, None, None, None, "v", "[1]", '{"c":1}')


def test_non_objects_parse_to_null(spark):
    df = spark.createDataFrame([("not json",), ("",), (None,), ("[1,2]",)], "j string")
    schema = variant_struct({"a": None})
    assert [r[0] for r in df.select(parse_object(F.col("j"), schema).isNull()).collect()] == \
        [True, True, True, True]


def test_only_whole_objects_parse(spark):
    good = ['{"u":1}', ' {"u":1}\r\n', '{"u":"\\/x"}', "{}"]
    bad = ['{"u":1} {"u":2}', '{"u":1} junk }', "{'u':1}", '{"u":1}] {}', '{"u":1},{"u":2}', '{"u":1}}', "null", "1",
           '{"u":NaN}', '{u:1}', '{"u":1,}']
    df = spark.createDataFrame([(t,) for t in good + bad], "j string")
    got = df.select("j", parse_object(F.col("j"), text_struct({"u": None})).isNotNull(),
                    top_level_keys(F.col("j")).isNotNull()).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {t: (t in good, t in good) for t in good + bad}


def test_text_that_begins_like_json_stays(spark):
    df = spark.createDataFrame([('{"a": {"s": "[q]", "t": "{}", "o": {"x": 1}, "l": [1], "n": 5}}',)], "j string")
    p = df.select("j", parse_object(F.col("j"), text_struct({"a": dict.fromkeys("stoln")})).alias("p"))
    got = p.select(*[text_scalar(F.col("p.a")[k], F.col("j"), "a", k) for k in "stoln"]).first()
    assert tuple(got) == ("[q]", "{}", None, None, "5")


def test_numbers_as_written(spark):
    raw = '{"units": 3.0, "amt": 100.10, "code": "0450", "big": 12345678.9, "d": "[x]", "o": [1]}'
    df = spark.createDataFrame([(raw,)], "j string")
    p = parse_object(F.col("j"), text_struct({"units": None, "amt": None, "code": None,
                                              "big": None, "d": None, "o": None}))
    got = df.select(p.alias("p"), "j").select(
        *[text_scalar_as_written(F.col("p")[k], F.col("j"), k) for k in
          ["units", "amt", "code", "big", "d", "o"]]).collect()[0]
    assert tuple(got) == ("3.0", "100.10", "0450", "12345678.9", "[x]", None)


def test_md5_concat_nulls_and_collisions(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "3")], "a string, b string")
    keys = [r[0] for r in df.select(md5_concat(F.col("a"), F.col("b"))).collect()]
    assert keys[0] == keys[1] and keys[2] is None


def test_surrogate_key(spark):
    df = spark.createDataFrame([("Acme", 1, 10), (None, 1, 10), ("", 1, 10)],
                               "p string, c int, i int")
    keys = [r[0] for r in df.select(surrogate_key(F.col("p"), F.col("c"), F.col("i"))).collect()]
    assert keys[0] == "1a40780afa5beea261b8e939bb90b040"
    assert keys[1] is not None and keys[2] is not None and keys[1] != keys[2]


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([("12.5",), ("-12.5",), ("$1,200.50",), ("1.0",), ("+7",),
                                (" 5",), (None,)], "s string")
    got = one(df.select(lenient_amount(F.col("s")), lenient_int(F.col("s"))))
    assert [g[0] for g in got] == [13, -13, None, 1, 7, None, None]
    assert [g[1] for g in got] == [None, None, None, None, 7, None, None]
    bad = spark.createDataFrame([("x",)], "s string").select(strict_cast(F.col("s"), "bigint"))
    with pytest.raises(Exception):
        bad.collect()


def test_short_us_date(spark):
    texts = ["1/1/69", "01/01/70", "2/29/96", "2/30/21", "1/5/2021", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(short_us_date(F.col("s"))).collect()]
    assert got == [dt.date(2069, 1, 1), dt.date(1970, 1, 1), dt.date(1996, 2, 29), None, None,
                   None, None]


def test_batch_time_from_folder(spark):
    paths = ["s3://b/c/json/2026-02-01 10:00:00.123456/f.json", "s3://b/c/json/2026-02-01 10:00:00/f",
             "s3://b/c/json/20261012T150643.617471/f.json", "s3://b/json/2026-02-30 10:00:00/f",
             "s3://b/json/junk/f"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(batch_time(parent_folder(F.col("p")))).collect()]
    assert got == [dt.datetime(2026, 2, 1, 10, 0, 0, 123456), dt.datetime(2026, 2, 1, 10),
                   dt.datetime(2026, 10, 12, 15, 6, 43, 617471), None, None]


def test_last_segment_and_keys(spark):
    df = spark.createDataFrame([("customers/3/adGroups/8", '{"a\\/b": 1, "c": 2}'),
                                ("plain", "[1]")], "s string, j string")
    got = one(df.select(last_segment(F.col("s"), "/"), top_level_keys(F.col("j"))))
    assert got == [("8", ["a/b", "c"]), ("plain", None)]


def test_json_objects_are_read_as_json_defines_them(spark):
    from tidewater.functions.json import parse_object, text_scalar_as_written, text_struct, top_level_keys

    lines = ['{"x":{"units":9},"units":2.50}', '\t{"units":1}', '{"units":1} tail', "{'units':1}", None]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    leaf = parse_object(F.col("line"), text_struct({"units": None}))["units"]
    got = df.select("i", text_scalar_as_written(leaf, F.col("line"), "units").alias("units"),
                    top_level_keys(F.col("line")).alias("keys")).orderBy("i").collect()
    assert [r["units"] for r in got] == ["2.50", "1", None, None, None]
    assert [r["keys"] for r in got[:3]] == [["x", "units"], ["units"], None]


def test_a_final_line_break_is_not_part_of_a_number(spark):
    from tidewater.functions.parsing import lenient_int

    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(lenient_int(F.col("t"))).collect()] == [None, 12]
