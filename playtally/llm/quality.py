"""Quality filtering with a short-circuiting rule cascade, using only Spark SQL expressions.

Evaluation stops at the first rule that rejects a document, so rule order determines the cost.
Each rule is profiled on a sample, and those with the most rejections per unit of time run first.
The order never changes which documents are kept.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playtally.defaults import SEED
from playtally.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields
from playtally.llm.quality_rules import RULES, Rule

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_log = logging.getLogger(__name__)


class RuleProfile(NamedTuple):
    """Runtime per rule and document count per set of rejecting rules, measured on a sample."""

    nanoseconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Add quality metrics and filter results to ``docs``, which must have a ``text`` column.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` is true if there are fewer than
    50 words or over half are repeats. Other documents are checked against ``rules``, and are
    ``kept`` if none rejects them. ``rejected_by`` is ``base`` or the first rejecting rule, in the
    order determined by profiling about ``sample_size`` documents.

    Null or empty text has zero counts and fails the base rules. Runtime is ``O(n log n)`` in a
    text's word count. Rows are evaluated independently, including duplicates, and empty input gives
    empty output. Existing columns are preserved unless an output column of the same name replaces
    them. Documents are not shuffled.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_size))
    _log.info(
        "quality rules run in the order %s", [rule.name for rule in ordered_rules]
    )

    def apply_rules(doc: Column) -> Column:
        reason = when(_fails_base_rules(doc), "base")
        for rule in ordered_rules:
            reason = reason.when(rule.rejects(doc), rule.name)
        counts = [doc[name].alias(name) for name in COUNT_COLUMNS]
        return struct(
            *counts,
            _fails_base_rules(doc).alias("base_failed"),
            reason.alias("rejected_by"),
        )

    evaluated_df = with_struct_fields(
        docs, let(_compute_text_stats(text_or_empty()), apply_rules)
    )
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> RuleProfile:
    """Measure each rule's runtime and rejections on sampled documents that pass the base rules."""
    if not rules:
        return RuleProfile({}, {})
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rules(doc: Column) -> Column:
        timed_results = [
            struct(
                clock.alias("start"),
                rule.rejects(doc).alias("rejects"),
                clock.alias("end"),
            )
            for rule in rules
        ]
        return when(~_fails_base_rules(doc), array(*timed_results))

    sample_df = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), SEED
    )
    trials_df = sample_df.select(
        let(_compute_text_stats(text_or_empty()), time_rules).alias("trials")
    )
    durations = [
        expr(f"sum(trials[{i}].end - trials[{i}].start)") for i in range(len(rules))
    ]
    outcome_rows = (
        trials_df.filter("trials IS NOT NULL")
        .groupBy(col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("documents"), array(*durations).alias("spent"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.spent[i] for row in outcome_rows)
            for i, rule in enumerate(rules)
        },
        {
            frozenset(
                rule.name for rule, rejected in zip(rules, row.rejects) if rejected
            ): row.documents
            for row in outcome_rows
        },
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules by rejections per unit cost, counting only documents that pass earlier rules.

    This is the greedy ordering for correlated filters from Babu et al. (2004). Rules that reject no
    remaining documents go last, cheapest first.
    """
    pending_rules, outcomes, ordered_rules = list(rules), dict(profile.outcomes), []

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(profile.nanoseconds[rule.name], 1)
        return (
            sum(count for failed, count in outcomes.items() if rule.name in failed)
            / cost,
            -cost,
        )

    while pending_rules:
        best = max(pending_rules, key=score_rule)
        pending_rules.remove(best)
        ordered_rules.append(best)
        outcomes = {
            failed: count
            for failed, count in outcomes.items()
            if best.name not in failed
        }
    return ordered_rules


def _compute_text_stats(text: Column) -> Column:
    """Build the struct of text, words, lines and counts that rules take as input."""

    def build_struct(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
        )
        count_cols = [
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts)
        ]
        return struct(
            text.alias("text"), words.alias("words"), lines.alias("lines"), *count_cols
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_struct(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(word: Column, i: Column) -> Column:
        phrase = concat_ws(" ", word, words[i + 1], words[i + 2])
        return struct(phrase.alias("phrase"), i.alias("start"))

    def find_repeat_starts(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            before = get(trigrams, i - 1)
            after = get(trigrams, i + 1)
            return (trigram["phrase"] == before["phrase"]) | (
                trigram["phrase"] == after["phrase"]
            )

        return sort_array(F.filter(trigrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngram_size = lit(3)
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(
        let(sort_array(transform(first_words, build_trigram)), find_repeat_starts),
        count_covered_words,
    )


def _fails_base_rules(doc: Column) -> Column:
    is_repetitive = 100 * doc["n_repeat_words"] > MAX_REPEAT_PERCENT * doc["n_words"]
    return (doc["n_words"] < MIN_WORDS) | is_repetitive
