"""Queries that apply each corpus operator to a full table with its default settings.

Large outputs, such as token IDs or spans, are summarized with a checksum or digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    isnull,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
    when,
    xxhash64,
)

from playtally.llm.columns import text_or_empty, word_count
from playtally.llm.embedding_dedup import embedding_groups
from playtally.llm.language import fit_language_model, identify_languages
from playtally.llm.license_signatures import MENTION
from playtally.llm.licenses import scan_licenses
from playtally.llm.mixing import MIX_COLUMNS, cyclic_weights, mix_sources
from playtally.llm.packing import chunk_documents, assign_chunks_to_sequences
from playtally.llm.pii.patterns import PATTERN_KINDS
from playtally.llm.pii.scan import find_personal_data, fit_tagger
from playtally.llm.quality import COUNT_COLUMNS, evaluate_quality
from playtally.llm.simhash import simhash_groups
from playtally.llm.tables import read_corpus
from playtally.llm.token_files import read_token_files, write_token_files
from playtally.llm.tokenizer import default_tokenizer_path
from playtally.llm.urls import filter_urls, create_rule_table
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths


def quality_verdicts(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return evaluate_quality(read_corpus(spark, data)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )


def document_languages(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        (col("language") != col("nearest_lang")).alias("rejected"),
    )


def document_licenses(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Label documents with detected licenses and locate mentions of the three base licenses."""
    mentions = F.filter(
        "detections", lambda detection: detection["priority"] == MENTION
    )
    return scan_licenses(read_corpus(spark, data)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).cast("bigint").alias("first_word"),
        array_max(mentions["start"]).cast("bigint").alias("last_word"),
        _format_labels(mentions["label"]).alias("base_labels"),
        _format_labels(concat(mentions["label"], "labels")).alias("labels"),
        "score",
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def near_duplicate_documents(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash_groups(read_corpus(spark, data)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def url_verdicts(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Allow or block each page by its longest matching URL rule or by keywords in its hostname."""
    evaluated_df = filter_urls(
        read_corpus(spark, data, "pages"), create_rule_table(spark)
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def packed_pieces(
    spark: SparkSession, data: InputPaths, *, tokenizer: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_layout(read_corpus(spark, data), tokenizer)


def build_packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Assign the chunks of ``docs`` to sequences, replacing their token IDs with a checksum."""
    chunks_df = chunk_documents(docs, tokenizer or default_tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_vectors(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count each embedding's near-duplicates and keep the lowest ID in each group."""
    return embedding_groups(read_corpus(spark, data, "embeddings"))


def stored_token_ids(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as binary token shards, then read them back and return a summary."""
    output_dir = output or new_scratch_path(spark)
    write_token_files(
        read_corpus(spark, data), output_dir, tokenizer or default_tokenizer_path()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def source_mixture(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute how many words each document adds to the training mix to meet its source's target."""
    size = word_count(text_or_empty()).alias("size")
    text_hash = when(isnull("doc_id"), xxhash64("text")).alias("text_hash")
    sizes_df = materialize(
        read_corpus(spark, data).select("doc_id", "source", size, text_hash)
    )
    mix_df = mix_sources(sizes_df, cyclic_weights(sizes_df), size=col("size"))
    return mix_df.select("doc_id", *MIX_COLUMNS, "source")


def personal_data_spans(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""
    docs = read_corpus(spark, data)

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _format_spans(spans: str) -> Column:
    items = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(items, ",")
