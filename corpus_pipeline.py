"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
read back as the next stage's input, so losing an executor never recomputes an earlier stage.

Every row is treated as a document, even if its id is null or duplicated. Null and empty texts fail
the quality rules, and deduplication keeps one of each set of duplicate rows. Each stage documents
how it handles such rows if it receives them anyway. All stages read long texts without truncation,
drop columns outside the ``documents`` schema, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playtally.llm.mixing import cyclic_weights, mix_sources, apply_mix
from playtally.llm.pii.scan import fit_tagger, redact_personal_data
from playtally.llm.quality import evaluate_quality
from playtally.llm.queries import build_packing_layout
from playtally.llm.simhash import drop_near_duplicates
from playtally.llm.tables import read_corpus
from playtally.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Null and empty texts are dropped; other nulls are ignored. Duplicate rows pass or fail together.
    """
    return evaluate_quality(docs).filter("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Texts with no words, including nulls, form a single group. Null ids sort last, and a content
    hash breaks ties between rows with the same id.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type.

    All rows are kept, including duplicates. ``n_chars`` is recomputed and is null for null text.
    """
    return _recompute_n_chars(redact_personal_data(docs, fit_tagger(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to reach each source's target share.

    Upsampled copies keep their id, and texts with no words are dropped. A null source is treated
    as its own source, and each duplicate row counts as a separate document.
    """
    return _recompute_n_chars(
        apply_mix(mix_sources(docs.select(*COLUMNS), cyclic_weights(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences and return the segment layout.

    Null or empty text yields only the end-of-document token. Duplicate rows are packed separately.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
