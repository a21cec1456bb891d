"""License notice detection with prioritized signature rules, using only Spark SQL expressions.

A single pass over a text's words locates the keywords. Only the signatures for those keywords are
evaluated, and only on the surrounding words, so texts without keywords skip signature matching.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    concat,
    concat_ws,
    elt,
    exists,
    flatten,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from playtally.llm.columns import ascii_lower, let, text_or_empty, with_struct_fields
from playtally.llm.license_signatures import CONTEXT_WORDS, SIGNATURES, Signature

# Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan ``text`` for license notices and add ``n_words, detections, labels, score``.

    Each detection has zero-based ``start`` and ``end`` word offsets, a ``label``, a ``priority``,
    its ``signature`` index and a ``suppressed`` flag. A detection is suppressed if one of higher
    priority overlaps it, or one of equal priority contains it; exact ties go to the earlier
    signature. ``labels`` holds the sorted, distinct labels of the unsuppressed detections.
    ``score`` is their highest priority divided by the highest in ``signatures``, or 0 if none.

    Null and empty texts have no words and no detections. Texts are scanned in full, in linear time
    regardless of how many notices they contain. Each row is scanned independently, including
    duplicates, without a shuffle. Input columns are preserved unless an output column of the same
    name replaces them. Empty input produces empty output.
    """
    max_priority = max(signature.priority for signature in signatures)

    def build_result(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
        return struct(
            size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
            (zeroifnull(array_max(unsuppressed["priority"])) / max_priority).alias(
                "score"
            ),
        )

    def scan(words: Column) -> Column:
        resolved = let(_matches_by_keyword(words, signatures), _resolve_overlaps)
        return let(resolved, lambda detections: build_result(words, detections))

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    return with_struct_fields(docs, let(words, scan))


def _matches_by_keyword(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return an array of signature matches for each keyword occurrence, in text order."""
    keyword_index = defaultdict(list)
    for signature_idx, signature in enumerate(signatures):
        for keyword in signature.keywords:
            keyword_index[keyword].append(
                {"signature": signature_idx, **signature._asdict()}
            )
    schema = "map<string, array<struct<label string, priority int, signature int>>>"
    rules = from_json(lit(json.dumps(keyword_index)), schema)

    def extract_match(context: Column, rule: Column) -> Column:
        # elt evaluates only the selected branch, and each branch compiles its pattern once.
        branches = [
            regexp_extract(context, f" ({sig.pattern}) ", 1) for sig in signatures
        ]
        return elt(rule["signature"] + 1, *branches)

    def to_detection(text: Column, rule: Column, pos: Column) -> Column:
        start = pos + 1 - size(split(substring_index(text, "@", 1), " "))
        end = start + size(split(text, " "))
        return when(text != "", rule.withField("start", start).withField("end", end))

    def find_matches(pos: Column) -> Column:
        def apply_rules(context: Column) -> Column:
            def apply_rule(rule: Column) -> Column:
                return let(
                    extract_match(context, rule),
                    lambda text: to_detection(text, rule, pos),
                )

            return transform(rules[words[pos]], apply_rule)

        return F.filter(let(_keyword_context(words, pos), apply_rules), isnotnull)

    positions = transform(
        words, lambda word, pos: when(word.isin(list(keyword_index)), pos)
    )
    return transform(F.filter(positions, isnotnull), find_matches)


def _keyword_context(words: Column, pos: Column) -> Column:
    """Return a keyword's context window as a space-padded string, with ``@`` before the keyword."""
    lookback = least(pos, lit(CONTEXT_WORDS))
    before = F.slice(words, pos - lookback + 1, lookback)
    after = F.slice(words, pos + 2, CONTEXT_WORDS)
    return concat_ws(" ", lit(""), before, concat(lit("@"), words[pos]), after, lit(""))


def _resolve_overlaps(by_keyword: Column) -> Column:
    """Flatten the matches and flag the suppressed ones.

    Matches can overlap only if their keywords are at most ``2 * CONTEXT_WORDS`` words apart.
    """

    def flag_matches(matches: Column, idx: Column) -> Column:
        nearby = flatten(
            F.slice(by_keyword, greatest(idx - radius, lit(0)) + 1, 2 * radius + 1)
        )

        def flag_match(match: Column) -> Column:
            return match.withField(
                "suppressed", exists(nearby, lambda other: _suppresses(other, match))
            )

        return transform(matches, flag_match)

    radius = 2 * CONTEXT_WORDS
    return flatten(transform(by_keyword, flag_matches))


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = contains & (is_longer | (other["signature"] < match["signature"]))
    priority_diff = other["priority"] - match["priority"]
    return overlaps & ((priority_diff > 0) | (priority_diff == 0) & wins_tie)
