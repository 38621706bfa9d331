"""Turns the raw ``documents`` table into packed training sequences.

Each stage takes the documents that its predecessor kept and returns those
that go on; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.llm import decontamination, line_dedup, near_duplicates, packing, quality_classifier
from enumera.llm.text import stored
from enumera.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier, learnt from the ``labels`` table, rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality_classifier.keep_good_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document of which nothing remains goes."""
    # The documents may have a column of this name already; it stays theirs.
    cut = line_dedup.dedup_lines(docs.withColumnRenamed("removed_lines", "_own_removed_lines"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    kept = cut.where("removed_lines = 0 OR text <> ''").drop("removed_lines")
    return kept.withColumnRenamed("_own_removed_lines", "removed_lines").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate class."""
    later = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a test item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what remains into sequences in which every source keeps its share."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
