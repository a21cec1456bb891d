"""The vocabulary of valid labels, which the models use as their fixed features and classes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.defaults import DIMENSIONS

MAX_TERMS = 500


class Term(NamedTuple):
    """A valid genre or mood label."""

    dimension: str
    label: str

    def applies(self) -> Column:
        """Return a null-safe condition that the row's catalog column equals this label."""
        return col(self.dimension).eqNullSafe(self.label)


def collect_terms(terms_df: DataFrame) -> list[Term]:
    """Collect the terms to the driver in sorted order.

    Each term becomes a column, so more than ``MAX_TERMS`` terms raises ``ValueError``.
    """
    supported_df = terms_df.filter(col("dimension").isin(*DIMENSIONS))
    rows = supported_df.select("dimension", "term").take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the models support at most {MAX_TERMS} catalog terms")
    return sorted(Term(*row) for row in rows)
