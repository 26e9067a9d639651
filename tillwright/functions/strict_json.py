"""Strict, typed parsing of JSON objects, built on ``from_json``.

By default, ``from_json`` ignores trailing text, does not distinguish ``"16"`` from ``16`` and loses
precision on long numbers. A preprocessing pass therefore tags every string and number: ``"abc"`` becomes
``"#abc"`` and ``1.50`` becomes ``"1.50#"``. :func:`parse_members` returns tagged values, which the
``as_*`` functions decode. These functions evaluate their argument several times, so project each parsed
object into its own column first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = r"(?<![0-9])(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_TZ_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_members(text: Column) -> Column:
    """Parse ``text`` into (key, value) members in reverse order; null unless it is exactly one JSON object."""
    tagged = F.regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2#$1"'
    )
    # All input keys are tagged, so the untagged sentinel key appears only if the object has no trailing text.
    with_sentinel = F.concat(F.lit("["), tagged, F.lit(',{"end":null}]'))
    parsed = F.from_json(
        with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )

    def extract_single_object(objects: Column) -> Column:
        is_complete = (F.size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), "end"
        )
        return F.when(is_complete, F.reverse(F.map_entries(F.get(objects, 0))))

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), extract_single_object)[0]


def _lookup_value(entries: Column, key: Column) -> Column:
    return F.get(entries, F.array_position(entries["key"], key).cast("int") - 1)[
        "value"
    ]


def get_member(entries: Column, name: str) -> Column:
    """Return the tagged value of the member with this exact name, using the last occurrence of a duplicate key."""
    return _lookup_value(entries, F.lit(f"#{name}"))


def get_member_types(entries: Column) -> Column:
    """Return a (name, type) struct for each distinct key, using the last occurrence of a duplicate key."""

    def describe_member(key: Column) -> Column:
        return F.struct(
            as_string(key).alias("name"),
            get_json_type(_lookup_value(entries, key)).alias("type"),
        )

    return F.transform(F.array_distinct(F.reverse(entries["key"])), describe_member)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("#"), "string")
        .when(value.endswith("#"), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def as_object(value: Column) -> Column:
    """Return the members of a tagged value; null unless it is a JSON object."""
    return F.when(
        value.startswith("{"),
        F.reverse(F.map_entries(F.from_json(value, "map<string,string>"))),
    )


def as_string(value: Column) -> Column:
    """Decode a tagged value as a string; null unless it is a JSON string."""
    return F.when(value.startswith("#"), F.substr(value, F.lit(2)))


def as_long(value: Column) -> Column:
    """Decode a tagged value as a 64-bit integer; null unless it is an integer literal within range."""
    return F.when(
        value.rlike(r"\A-?\d+#\z"), F.substring_index(value, "#", 1).try_cast("long")
    )


def as_money(value: Column) -> Column:
    """Decode a tagged value as ``decimal(12,2)``, rounding half up; null unless it is a number within range."""
    literal = F.when(get_json_type(value) == "number", F.substring_index(value, "#", 1))
    magnitude = F.abs(literal.try_cast("double"))
    # Handle extreme exponents as doubles, because an exact decimal cast would expand all their digits.
    return (
        F.when(magnitude < 0.001, "0")
        .when(magnitude < 1e11, literal)
        .try_cast("decimal(12,2)")
    )


def as_utc_timestamp(value: Column) -> Column:
    """Parse a tagged string like ``2024-01-31T23:59:59.5-03:30`` to UTC; null unless it is a valid timestamp."""
    text = as_string(value)
    local_ts = F.regexp_extract(text, _TIMESTAMP_TZ_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    utc_offset = (
        F.when(text.endswith("Z"), 0)
        .when(F.substring(text, -6, 1) == "+", minutes)
        .otherwise(-minutes)
    )
    utc_ts = local_ts - F.expr("INTERVAL 1 MINUTE") * utc_offset
    return F.when(F.year(utc_ts).between(1, 9999), utc_ts)
