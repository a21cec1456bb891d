"""Play and song ingestion: loading, validation, cleaning, merging and enrichment."""
