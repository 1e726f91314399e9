"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as Parquet and
read again as the next stage's documents, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatlas.llm.near_dedup import near_duplicate_classes
from climatlas.llm.packing import default_tokenizer, pack_documents
from climatlas.llm.quality_classifier import score_quality
from climatlas.llm.quality_rules import measure_quality
from climatlas.llm.storage import stored
from climatlas.llm.substring_dedup import remove_passages, repeated_passages
from climatlas.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _without(docs, measure_quality(docs).where("NOT kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the labels table, takes for good ones."""
    return _without(docs, score_quality(docs, read_table(spark, data_dir, "labels")).where("predicted = 0"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document, by id, of every group of near duplicates."""
    return _without(docs, near_duplicate_classes(docs).where("doc_id <> class_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    return remove_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
