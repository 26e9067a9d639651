"""Tests for column expressions on boundary and out-of-range values."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillwright.functions import strict_json
from tillwright.functions.money import price
from tillwright.functions.text import csv_fields, extract_query_parameter
from tillwright.functions.times import (
    HOUR,
    from_timestamp_ltz,
    to_epoch_micros,
    time_bucket_index,
    time_bucket_start,
    to_timestamp_ltz,
)
from tillwright.sources.tables import create_small_dataframe


def apply(spark, column_fn, data_type, values):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_price_uses_decimal_half_up_rounding_and_returns_null_for_invalid_values(spark):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        0.29: "0.29",
        9999999999.996: "1e10",
        1e10: None,
        float("nan"): None,
    }
    assert apply(spark, price, "double", cases) == [
        text and Decimal(text) for text in cases.values()
    ]


def test_dst_gap_and_pre_epoch_timestamps_are_not_shifted(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    hours = apply(
        spark,
        lambda ts: time_bucket_start(
            time_bucket_index(to_epoch_micros(ts), HOUR), HOUR
        ),
        "timestamp_ntz",
        timestamps,
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert (
        apply(
            spark,
            lambda ts: from_timestamp_ltz(to_timestamp_ltz(ts)),
            "timestamp_ntz",
            timestamps,
        )
        == timestamps
    )


def test_csv_quotes_must_enclose_whole_fields(spark):
    cases = {
        '" a,""b"" ",, c ,""': ['a,"b"', None, "c", None],
        "": [None],
        ' "a"': None,
        'a"b': None,
        '"a': None,
    }
    assert apply(spark, csv_fields, "string", cases) == list(cases.values())


def test_parsers_handle_large_inputs_with_many_escapes_and_delimiters(spark):
    text = 'a",\\' * 500_000
    assert apply(
        spark, csv_fields, "string", ['1,"' + text.replace('"', '""') + '"']
    ) == [["1", text]]
    assert apply(
        spark,
        lambda url: extract_query_parameter(url, "k"),
        "string",
        ["/?" + "a=b&" * 500_000 + "k=v"],
    ) == ["v"]

    def extract_note(json_col):
        return strict_json.as_string(
            strict_json.get_member(strict_json.parse_members(json_col), "note")
        )

    assert apply(
        spark,
        extract_note,
        "string",
        [json.dumps({"note": text}), json.dumps({"note": text})[:-2]],
    ) == [text, None]
