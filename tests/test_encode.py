"""JSON encoding of every supported type, and decoding back."""

import datetime as dt
import decimal
import json

import pytest

from tidemark.functions.encode import decode_values, rows_to_json

SCHEMA = ("id long, ts timestamp, note string, amount decimal(10,2), ratio double, flag boolean, "
          "day date, raw binary")


def test_types_encode_in_the_message_format(spark):
    row = (1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc), None,
           decimal.Decimal("1.50"), 12345678.9, True, dt.date(2024, 1, 2), bytes([1, 255]))
    got = rows_to_json(spark.createDataFrame([row], SCHEMA)).first()["values"]
    assert got == ('{"id":1,"ts":"2024-01-01 00:00:00.123456","amount":1.50,"ratio":1.23456789E7,'
                   '"flag":true,"day":"2024-01-02","raw":"Af8="}')


def test_all_null_row_is_empty_object(spark):
    got = rows_to_json(spark.createDataFrame([(None, None)], "a long, b string")).first()["values"]
    assert got == "{}"


def test_non_finite_and_text_that_looks_like_json(spark):
    # Made-up text with quotes, backslashes, tabs, newlines and JSON-looking content.
    memo = 'say "hi"\\\t{"x":1}\nNULL ünï'
    df = spark.createDataFrame([(float("nan"), float("inf"), memo)], "a double, b double, m string")
    got = rows_to_json(df).first()["values"]
    assert json.loads(got) == {"a": "NaN", "b": "Infinity", "m": memo}


def test_decode_round_trip(spark):
    row = (7, dt.datetime(2026, 10, 1, 1, 2, 3, 7000, tzinfo=dt.timezone.utc), "x", decimal.Decimal("-2.30"),
           None, False, dt.date(2026, 10, 1), bytes(range(16)))
    df = spark.createDataFrame([row], SCHEMA)
    back = decode_values(rows_to_json(df), df.schema).first()
    assert tuple(back) == tuple(df.first())


def test_duplicate_names_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long").toDF("a", "a")
    with pytest.raises(ValueError):
        rows_to_json(df)
