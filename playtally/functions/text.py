"""Validation and normalization of ids, labels and names."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, translate, trim


def is_well_formed_id(text: Column) -> Column:
    """Check whether the text is exactly eight lowercase hex digits; null for null input."""
    return text.rlike(r"\A[0-9a-f]{8}\z")


def is_repairable_id(text: Column) -> Column:
    """Check whether the text is a well-formed id after ``normalize_ascii``; null for null input."""
    return text.rlike(r"\A *[0-9a-fA-F]{8} *\z")


def normalize_ascii(text: Column) -> Column:
    """Trim surrounding spaces and lowercase A-Z, leaving all other characters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(text: Column) -> Column:
    """Normalize a title or artist name so that trivially different spellings compare equal.

    Applies Unicode NFC, lowercases and collapses whitespace. Accents and punctuation are
    preserved. Spark has no built-in Unicode normalization, so that step runs in a pandas UDF.
    """

    @pandas_udf("string")
    def to_nfc_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_nfc_lower(text), r"[ \t\n\r\xA0]+", " "))
