"""Weighted source mixing that samples each source to its exact budget.

Documents are assigned pseudorandom hash keys and range-sorted within their source. Distributed
prefix sums over their sizes locate the cutoff key, where the budget left after all full epochs runs
out. Only keys and sizes are sorted; each document's allocation is determined by comparing its key
with its source's cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.defaults import SEED
from playtally.llm.columns import (
    WHITESPACE_CHARS,
    content_hash,
    text_or_empty,
    word_count,
)
from playtally.llm.prefix_sums import with_prefix_sum
from playtally.operators.joins import adaptive_join
from playtally.operators.ranking import with_global_row_number
from playtally.sources.scratch import materialize, materialize_with_metrics

WEIGHT_CYCLE = (5, 2, 1)
VOLUME = 1.5
MAX_EPOCHS = 2

MIX_COLUMNS = ("size", "source_size", "target", "taken")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = with_global_row_number(
        materialize(docs.select("source").distinct()), [asc_nulls_last("source")]
    )
    cycle_idx = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit(list(map(float, cycle)))[cycle_idx].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = VOLUME,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size, source_size, target`` and the sampled amount ``taken`` to ``doc_id, source`` rows.

    A total budget of ``volume`` times the corpus size is split among the sources by ``weights``
    (``source, weight``). Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed among the other sources. A source's ``taken`` values, including repeats,
    sum exactly to its rounded target, and at most one of its documents is truncated. ``size``
    defaults to the word count of ``text``, but can be another measure such as a token count.

    A null source is treated as a regular source, and sources without a positive weight are not
    sampled. Null texts, empty texts and null sizes count as size 0. Each row is a separate document,
    even if its id is null or duplicated. Rows with null ids are sampled by content hash, which also
    breaks ties, so results are deterministic regardless of row order. Input columns are preserved
    unless an output column of the same name replaces them. Empty input produces empty output.
    """
    size = (
        word_count(text_or_empty()) if size is None else zeroifnull(size).cast("bigint")
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in MIX_COLUMNS
    ]
    doc_struct = struct(*(f"`{name.replace('`', '``')}`" for name in passthrough_cols))
    fallback_id = when(isnull("doc.doc_id"), content_hash(col("doc")))
    rows = docs.select(
        doc_struct.alias("doc"), _null_safe_source_key(), size.alias("size")
    ).withColumn("key", xxhash64(lit(seed), "doc.doc_id", fallback_id, "size"))
    key_sizes = materialize(
        rows.groupBy("origin", "key").agg(
            F.sum("size").alias("units"), count("*").alias("rows")
        )
    )
    targets = _compute_source_targets(key_sizes, weights, volume, max_epochs)
    cutoffs, metrics = materialize_with_metrics(
        _compute_epoch_cutoffs(key_sizes, targets), tied=count_if(col("rows") > 1)
    )
    rows = adaptive_join(rows, cutoffs, "origin", "inner")
    if metrics["tied"]:
        rows = _allocate_cutoff_remainder(rows)
    key = col("key")
    cutoff = col("cut")
    size = col("size")
    partial_size = greatest(least("leftover", size), lit(0))
    last_epoch_size = (
        when(key < cutoff, size).when(key == cutoff, partial_size).otherwise(0)
    )
    sampled_size = (col("epochs") * size + last_epoch_size).alias("taken")
    return rows.select("doc.*", "size", "source_size", "target", sampled_size)


def apply_mix(mix: DataFrame) -> DataFrame:
    """Build the corpus for a word-count mix, with the columns originally passed to ``mix_sources``.

    Each document is emitted under its original id once per full repeat, plus once truncated to its
    leading words if there is a remainder. Documents with no words are dropped.
    """
    size, sampled_size = col("size"), col("taken")
    remaining_size = explode(sequence(sampled_size, lit(1), -size))
    words = split("text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    truncated_text = array_join(F.slice(words, 1, sampled_size.cast("int")), "")
    return (
        mix.filter(sampled_size > 0)
        .withColumn("taken", remaining_size)
        .withColumn(
            "text", when(sampled_size < size, truncated_text).otherwise(col("text"))
        )
        .drop(*MIX_COLUMNS)
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    key_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return ``origin, source_size, target``, allocating the budget by weighted water-filling."""
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = key_sizes.groupBy("origin").agg(F.sum("units").alias("source_size"))
    sources = materialize(source_sizes.join(source_weights, "origin", "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            volume * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _compute_epoch_cutoffs(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff key ``cut`` of its partial epoch.

    ``leftover`` is the budget remaining for the ``rows`` documents with that key.
    """
    budgets = targets.withColumns(
        {
            "epochs": expr("bigint(rint(target)) div greatest(source_size, 1)"),
            "rest": expr("bigint(rint(target)) % greatest(source_size, 1)"),
        }
    )
    prefix_sums = with_prefix_sum(key_sizes, "origin", ["key"], "units", "before")
    cutoffs = (
        adaptive_join(prefix_sums, budgets, "origin", "inner")
        .filter("before <= rest AND rest < before + units")
        .selectExpr("origin", "key AS cut", "rest - before AS leftover", "rows")
    )
    return budgets.join(cutoffs, "origin", "left")


def _allocate_cutoff_remainder(df: DataFrame) -> DataFrame:
    """Allocate the remaining budget sequentially among duplicate rows that share a cutoff key."""
    is_at_cutoff = col("key").eqNullSafe(col("cut"))
    tiebreakers = {
        "content": content_hash(col("doc")),
        "turn": monotonically_increasing_id(),
    }
    tied_df = materialize(df.filter(is_at_cutoff).withColumns(tiebreakers))
    allocated_df = with_prefix_sum(
        tied_df, "origin", list(tiebreakers), "size", "before"
    )
    allocated_df = allocated_df.withColumn("leftover", col("leftover") - col("before"))
    return df.filter(~is_at_cutoff).unionByName(
        allocated_df.drop(*tiebreakers, "before")
    )
