"""Strict parsing of RFC 4180 CSV fields and their values.

Spark's CSV reader repairs unescaped quotes and parses timestamps leniently. Loads that quarantine
malformed records need to detect those errors instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches a quoted field (inner quotes doubled) or an unquoted field. Possessive quantifiers prevent
# backtracking on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def split_record(line: Column, num_fields: int) -> Column:
    """Split a line, preserving quotes; null unless it is exactly ``num_fields`` valid fields."""
    is_valid = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(
        is_valid, when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones; null if the result is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_strict_int(text: Column) -> Column:
    """Parse a 32-bit integer from an optional minus sign and ASCII digits; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
