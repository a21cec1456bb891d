"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.tables import InputPaths, Tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data: InputPaths, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet, loading only the columns in its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(Tables(spark, data).path(name))
