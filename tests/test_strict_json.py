"""Tests that JSON parsing matches Python's json module. The malformed lines are synthetic test data."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import PROPS
from tests.support import START, assert_same_rows, run_sql, write_tables
from tillwright.functions import strict_json
from tillwright.plans.loads.collector import ingest_collector_lines
from tillwright.sources.tables import create_small_dataframe

JSON_TYPES = {
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}

IDS = [
    "1",
    "-0",
    "1.0",
    "1e2",
    '"7"',
    "null",
    "true",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    "[1]",
    '"7#"',
]
TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-01-31T23:59:59.999999-03:30",
    "2024-02-29T00:00:00.5+23:59",
    "1500-01-01T00:00:00-00:00",
    "2023-02-29T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T23:59:60Z",
    "2024-01-01T00:00:00.1234567Z",
    "2024-01-01T00:00:00.Z",
    "2024-01-01 00:00:00Z",
    "2024-01-01T00:00:00z",
    "2024-01-01T00:00:00",
    "2024-01-01T00:00:00+0100",
    "2024-01-01T00:00:00+01:60",
    "2024-01-01T00:00:00Z\\n",
    "0000-01-01T00:00:00Z",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:59:59-01:00",
]
AMOUNTS = [
    "1.005",
    "-2.675",
    "1.00499999999999999999",
    "9999999999.994",
    "9999999999.995",
    "12",
    "1E+2",
    "5e-3",
]
AMOUNTS += [
    "1e999999",
    "1e-999999",
    "0e999999",
    "0." + "3" * 1500,
    '"1.5"',
    "null",
    "false",
]
TEXTS = [
    '" View "',
    '"\\tÉ#"',
    '""',
    '"1#"',
    '"a\\"b\\\\"',
    '"\\ud83d\\ude00"',
    "7",
    "null",
    '{"os":"x"}',
]
CONTEXTS = ['{"os":" Web"}', '{"os":"a","os":"b"}', '{"os":"a","os":1}', '{"OS":"a"}']
CONTEXTS += ['"{\\"os\\":\\"a\\"}"', "[]", "{}"]


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def generate_json_lines(n):
    """Generate JSON lines with mixed value types and duplicate keys, randomly mutating about a third of them."""
    rng = random.Random(11)
    field_generators = {
        "event_id": lambda: (
            rng.choice(IDS) if rng.random() < 0.2 else str(rng.randrange(4 * n))
        ),
        "ts": lambda: f'"{rng.choice(TIMES[:4] * 5 + TIMES)}"',
        "user_id": lambda: rng.choice(IDS),
        "event_type": lambda: rng.choice(TEXTS),
        "amount": lambda: rng.choice(AMOUNTS),
        "context": lambda: rng.choice(CONTEXTS),
    }
    mutations = [
        *"{}[]\",:\\ \t\n0-.e#'\x00\x0b\ufeff",
        "",
        "]x",
        ',{"end":null}]',
        "NaN",
        "/**/",
        "01",
        "null",
    ]
    lines = [None, *PROPS]
    for _ in range(n):
        field_names = rng.sample(
            [*field_generators, rng.choice(list(field_generators))],
            rng.choice([5, 7, 7]),
        )
        line = (
            "{"
            + rng.choice([",", " ,\n"]).join(
                f'"{name}":{field_generators[name]()}' for name in field_names
            )
            + "}"
        )
        if rng.random() < 0.35:
            offset = rng.choice([0, len(line), *rng.choices(range(len(line)), k=4)])
            line = (
                line[:offset]
                + rng.choice(mutations)
                + line[offset + rng.choice([0, 1]) :]
            )
        lines.append(line)
    return lines


def expected_outcomes(lines):
    def parse_long(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    def parse_string(value):
        return value if isinstance(value, str) else None

    def parse_utc_timestamp(value):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT[0-2]\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
            parse_string(value) or "",
        ):
            return None
        try:
            return (
                datetime.fromisoformat(value)
                .astimezone(timezone.utc)
                .replace(tzinfo=None)
            )
        except (ValueError, OverflowError):
            return None

    def parse_amount(value):
        if type(value) in (int, Decimal) and abs(value) < Decimal("9999999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    seen_event_ids = set()
    for line_id, line in sorted(lines):
        record = parse_strict_json_object(line)
        if record is None:
            status = "malformed"
        elif parse_long(record.get("event_id")) is None:
            status = "bad_id"
        elif parse_utc_timestamp(record.get("ts")) is None:
            status = "bad_ts"
        else:
            status = "duplicate" if record["event_id"] in seen_event_ids else "ok"
            seen_event_ids.add(record["event_id"])
        if status != "ok":
            yield (line_id, status, *[None] * 6)
            continue
        event_type = parse_string(record.get("event_type"))
        context = record.get("context")
        yield (
            line_id,
            status,
            record["event_id"],
            parse_utc_timestamp(record["ts"]),
            parse_long(record.get("user_id")),
            event_type and event_type.strip(" ").lower(),
            parse_amount(record.get("amount")),
            parse_string(context.get("os")) if isinstance(context, dict) else None,
        )


def test_object_parsing_and_member_types_match_python(spark):
    lines_df = create_small_dataframe(
        spark, [(line,) for line in generate_json_lines(6000)], "text string"
    )
    parsed_df = lines_df.withColumn("members", strict_json.parse_members(F.col("text")))
    for text, member_types in parsed_df.select(
        "text", strict_json.get_member_types(F.col("members"))
    ).collect():
        record = parse_strict_json_object(text)
        expected = (
            None
            if record is None
            else [(k, JSON_TYPES.get(type(v), "null")) for k, v in record.items()]
        )
        assert member_types == expected, text


def test_ingestion_of_malformed_lines_matches_python(spark, tmp_path):
    lines = list(enumerate(generate_json_lines(4000)))
    rows = [
        {"line_id": n, "file_name": "a.jsonl", "received_at": START, "raw_line": line}
        for n, line in lines
    ]
    expected = list(expected_outcomes(lines))
    assert {row[1] for row in expected} == {
        "ok",
        "duplicate",
        "bad_ts",
        "bad_id",
        "malformed",
    }
    assert_same_rows(
        ingest_collector_lines(spark, write_tables(tmp_path, collector_lines=rows)),
        expected,
    )


@pytest.mark.parametrize("tables", ["sf0.1", "awkward", "empty"])
def test_ingestion_of_collector_feed_matches_python(spark, data_dirs, tables):
    lines = run_sql(data_dirs[tables], "SELECT line_id, raw_line FROM collector_lines")
    assert_same_rows(
        ingest_collector_lines(spark, data_dirs[tables]), expected_outcomes(lines)
    )
