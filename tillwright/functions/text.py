"""Strict parsers for CSV records, dates and URL parameters."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def csv_fields(line: Column) -> Column:
    """Parse one CSV record into an array of trimmed values, with null for empty fields.

    Returns null for malformed quoting: a quote must either enclose a whole field or be escaped by
    doubling inside a quoted field. ``from_csv`` would silently repair such a record.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.trim(F.when(field.startswith('"'), unquoted).otherwise(field))
        return F.when(text != "", text)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(fields, parse_field),
    )


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and the cast succeeds."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the first value of a URL query parameter without decoding it, or an empty string if absent.

    Unlike ``parse_url``, this also handles malformed URLs.
    """
    return F.regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1
    )
