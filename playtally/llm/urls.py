"""URL allowlist and blocklist filtering, using only Spark SQL expressions and no joins.

Each URL expands to a few candidate keys that a rule could match. The keys of all URLs form the
universe of a Bloom filter cascade, which gives exact membership tests for those keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from playtally.llm.bloom_cascade import ERROR_RATE, build_cascade, cascade_contains
from playtally.llm.columns import ascii_lower, let, text_or_empty, with_struct_fields

# Default rules, as (verdict, host, path).
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Hostname keywords that indicate adult, gambling, drug, advertising and piracy sites.
BLOCKED_WORDS = tuple(
    """adult escort escorts hentai porn porno xxx bets betting casino casinos jackpot poker roulette
    slots cialis pills viagra ads adserver clickbait popunder spam keygen warez""".split()
)

# Rule size limits, which also bound the number of candidate keys per URL.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """Build the ``verdict, host, path`` table for ``filter_urls`` from a short list of rules."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(explode(rule_array).alias("rule"))
    return rows.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """Add ``host, path, rule, blocked_word, verdict`` to each page, based on its ``url``.

    A rule (``verdict, host, path``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins; ties go to the longer host, then to ``block``. If no
    rule matches, a host containing one of ``blocked_words``, delimited by non-letters, is blocked,
    and any other is allowed. ``error_rate`` tunes the cascade and does not affect verdicts.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. A rule without
    a host or verdict is ignored, and one without a path matches every path. Rows are evaluated
    independently, regardless of length or duplicates, and empty input produces empty output. Other
    columns pass through, unless an output column of the same name replaces them. ``pages`` is read
    more than once and must not change between reads.
    """
    rules = _normalize_rules(rules)
    shapes = _collect_rule_shapes(rules)
    parsed_pages = with_struct_fields(pages, _parse_url(text_or_empty("url")))
    host, path = col("host"), col("path")
    candidates = _candidate_rules(host, path, shapes)
    host_words = array_distinct(regexp_extract_all(host, lit("[a-z]+"), 0))

    word_keys = transform(lit(list(blocked_words)).cast("array<string>"), _word_key)
    member_keys = rules.select(
        _rule_key(struct("verdict", "host", "path")).alias("key")
    ).union(pages.sparkSession.range(1, numPartitions=1).select(explode(word_keys)))
    lookup_keys = concat(
        transform(candidates, _rule_key), transform(host_words, _word_key)
    )
    cascade = build_cascade(
        member_keys, parsed_pages.select(explode(lookup_keys).alias("key")), error_rate
    )

    def resolve_verdict(rule: Column, word: Column) -> Column:
        fallback = when(word.isNull(), "allow").otherwise("block")
        return struct(
            concat(rule["host"], rule["path"]).alias("rule"),
            word.alias("blocked_word"),
            coalesce(rule["verdict"], fallback).alias("verdict"),
        )

    matched_rule = array_max(
        F.filter(candidates, lambda rule: cascade_contains(cascade, _rule_key(rule)))
    )
    matched_word = get(
        F.filter(host_words, lambda word: cascade_contains(cascade, _word_key(word))), 0
    )
    verdict = let(
        matched_rule,
        lambda rule: let(matched_word, lambda word: resolve_verdict(rule, word)),
    )
    return with_struct_fields(parsed_pages, verdict)


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Collect the distinct (verdict, host label count, path length) tuples into a constant array."""
    n_labels = size(split("host", r"\."))
    path_length = length("path")
    is_valid = (
        col("verdict").isin("allow", "block")
        & (n_labels <= MAX_HOST_LABELS)
        & (path_length <= MAX_PATH_LENGTH)
    )
    shape = to_json(
        struct("verdict", n_labels.alias("labels"), path_length.alias("length"))
    )
    shapes = [
        row[0] for row in rules.select(when(is_valid, shape)).distinct().collect()
    ]
    if None in shapes:
        raise ValueError(
            "a rule is too long, or its verdict is neither allow nor block"
        )
    schema = "array<struct<verdict string, labels int, length int>>"
    return from_json(lit(f"[{','.join(shapes)}]"), schema)


def _candidate_rules(host: Column, path: Column, shapes: Column) -> Column:
    """Build the rule of each shape that would match the URL, as structs that sort by precedence."""

    def build_candidate(shape: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -shape["labels"])
        prefix = left(path, shape["length"])
        return struct(
            (length(suffix) + length(prefix)).alias("length"),
            length(suffix).alias("host_length"),
            shape["verdict"].alias("verdict"),
            suffix.alias("host"),
            prefix.alias("path"),
        )

    return transform(shapes, build_candidate)


def _rule_key(rule: Column) -> Column:
    return concat_ws("#", rule["verdict"], rule["host"], rule["path"])


def _word_key(word: Column) -> Column:
    return concat(lit("word#"), word)
