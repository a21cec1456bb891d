"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    to_json,
    transform,
    translate,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col_name, lit(""))


def valid_utf8_text() -> Column:
    """Make ``text`` safe to decode in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash(struct_col: Column) -> Column:
    """Hash a struct with fields of any type, for use as a tiebreaker independent of row order."""
    return xxhash64(to_json(struct_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a higher-order function's lambda is re-evaluated for every
    element, which takes quadratic time on long texts. Binding it to a lambda variable avoids this.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with ``df``'s columns, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name.

    The struct goes through ``explode`` so that it is evaluated once. Otherwise the optimizer may
    inline the expression into every downstream filter on one of its fields.
    """
    tmp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(tmp_col, explode(array(struct_col)))
    return (
        struct_df.drop(*struct_df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )
