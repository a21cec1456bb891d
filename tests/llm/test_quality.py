"""Test the quality filter cascade against reference counts, and check its rule ordering."""

from collections import Counter

from pyspark.sql.functions import raise_error, repeat, sha2

from playtally.llm.quality import (
    RuleProfile,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from playtally.llm.quality_rules import RULES, Rule
from playtally.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_native_scan,
    documents,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference(spark, tmp_path):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "#1 <b> a|b",
        prose(3, 49),
        prose(3, 50),
    ]
    texts += [half_repeated, f"{prose(1, 16)} {prose(2, 30)} {prose(1, 16)}"]
    texts += [prose(4, 60_000, "ab"), "again and " * 40_000]
    rows = [*enumerate(texts), (None, half_repeated), (3, "one")]
    result_df = quality_verdicts(spark, stored(documents(spark, rows), tmp_path))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(result_df), [(*row, not row[-1]) for row in expected]
    )


def test_each_rule_rejects_violating_text(spark):
    clean = prose(1)
    words, lines = clean.split(), clean.split("\n")
    texts_by_rule = {
        None: clean,
        "short_words": " ".join(word[:2] for word in words),
        "long_words": " ".join(word * 3 for word in words),
        "symbols": clean.replace(" ", "# ", 13),
        "duplicate_lines": clean + "\nmenu" * 13,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "trailing_ellipses": "\n".join(f"{line}.." for line in lines),
        "letterless_words": clean.replace(" ", " --- ", 40),
        "capitals": clean.upper(),
        "digits": " ".join(f"{word}123" for word in words),
        "exclamations": clean.replace(" ", "! "),
        "broken_encoding": clean.replace("e", "\ufffd", 7),
        "filler_text": f"Lorem ipsum {clean}",
    }
    assert texts_by_rule.keys() == {None, *(rule.name for rule in RULES)}
    result_df = evaluate_quality(
        documents(spark, [(0, text, name) for name, text in texts_by_rule.items()])
    )
    assert dict(collect_sorted_rows(result_df, "lang", "rejected_by")) == {
        name: name for name in texts_by_rule
    }


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"idle": 1, "slow": 100, "twin": 3, "best": 2, "rare": 4}
    outcomes = {("best", "twin", "slow"): 30, ("slow",): 20, ("rare",): 1, (): 49}
    profile = RuleProfile(
        costs, {frozenset(hits): count for hits, count in outcomes.items()}
    )
    cascade = order_rules([Rule(name, None) for name in costs], profile)
    assert [rule.name for rule in cascade] == ["best", "rare", "slow", "idle", "twin"]


def test_profiling_measures_cost_and_selectivity(spark):
    slow_rule = Rule("slow", lambda doc: sha2(repeat(doc["text"], 4000), 512) == "")
    length_rule = Rule("long", lambda doc: doc["n_words"] >= 75)
    docs_df = documents(spark, [(size, prose(size, size)) for size in range(45, 80)])
    profile = profile_rules(
        docs_df.coalesce(1), [slow_rule, length_rule], sample_size=100
    )
    assert profile.outcomes == {frozenset(): 25, frozenset({"long"}): 5}
    assert profile.nanoseconds["slow"] > profile.nanoseconds["long"]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    rules = [
        Rule("trap", lambda doc: raise_error(doc["text"]).isNull()),
        Rule("all", lambda doc: doc["n_words"] > 0),
    ]
    profile = RuleProfile({"trap": 1, "all": 1}, {frozenset({"all"}): 1})
    monkeypatch.setattr("playtally.llm.quality.profile_rules", lambda *_: profile)
    result_df = evaluate_quality(documents(spark, [(1, prose(1))]), rules)
    assert collect_sorted_rows(result_df, "rejected_by") == [("all",)]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, [(1, prose(1))]))
    ).filter("kept")
    assert collect_sorted_rows(result_df, "kept", "n_words", "record", "`a.b`") == [
        (True, 120, "extra", "extra")
    ]
    assert_single_native_scan(result_df)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_results_match_sample_labels(spark, sample):
    labels_df = spark.read.parquet(str(sample / "labels.parquet"))
    result_df = (
        quality_verdicts(spark, sample)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    outcomes = collect_sorted_rows(result_df, "quality", "kept")
    assert sum(label == predicted for label, predicted in outcomes) >= 0.99 * len(
        outcomes
    )
