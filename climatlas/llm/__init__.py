"""Preparing text corpora for language-model training: deduplication, quality filters,
packing, encoding, scoring, sharding and archiving of documents, as Spark jobs."""
