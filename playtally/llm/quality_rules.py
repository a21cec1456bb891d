"""Default language-agnostic quality rules.

Thresholds follow Rae et al. (2021) and Raffel et al. (2020) for rules defined in those papers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, regexp_count, regexp_replace, rtrim, size


class Rule(NamedTuple):
    """A named predicate that rejects a document when true.

    The predicate receives a struct of the ``text``, its ``words``, the ``lines`` that contain a
    word, and the counts reported by ``evaluate_quality``. A null result does not reject.
    """

    name: str
    rejects: Callable[[Column], Column]


def _match_rate_exceeds(pattern: str, threshold: float) -> Callable[[Column], Column]:
    return (
        lambda doc: regexp_count(doc["text"], lit(pattern)) > threshold * doc["n_words"]
    )


def _char_ratio_exceeds(
    char_class: str, threshold: float
) -> Callable[[Column], Column]:
    def rejects(doc: Column) -> Column:
        count = length(regexp_replace(doc["text"], f"[^{char_class}]+", ""))
        return count > threshold * doc["word_chars"]

    return rejects


def _element_ratio_exceeds(
    field: str, predicate: Callable[[Column], Column], threshold: float
) -> Callable:
    return lambda doc: size(F.filter(doc[field], predicate)) > threshold * size(
        doc[field]
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


RULES = (
    Rule("short_words", lambda doc: doc["word_chars"] < 3 * doc["n_words"]),
    Rule("long_words", lambda doc: doc["word_chars"] > 10 * doc["n_words"]),
    Rule("symbols", lambda doc: doc["n_symbols"] > 0.1 * doc["n_words"]),
    Rule("duplicate_lines", lambda doc: doc["n_dup_lines"] > 0.5 * size(doc["lines"])),
    Rule(
        "bullet_lines",
        _element_ratio_exceeds("lines", lambda line: line.rlike(r"^\s*[-*•‣◦]"), 0.9),
    ),
    Rule(
        "trailing_ellipses", _element_ratio_exceeds("lines", _ends_with_ellipsis, 0.3)
    ),
    Rule(
        "letterless_words",
        _element_ratio_exceeds("words", lambda word: ~word.rlike(r"\p{L}"), 0.2),
    ),
    Rule("capitals", _char_ratio_exceeds(r"\p{Lu}", 0.5)),
    Rule("digits", _char_ratio_exceeds("0-9", 0.3)),
    Rule("exclamations", _match_rate_exceeds("!", 0.3)),
    Rule("broken_encoding", _match_rate_exceeds(r"�", 0.05)),
    Rule("filler_text", lambda doc: doc["text"].rlike("(?i)lorem ipsum")),
)
