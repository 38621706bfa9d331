"""Text-corpus queries: each reads whole tables from a data folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.llm import (
    class_model,
    decontamination,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    resampling,
    token_files,
)
from enumera.llm.text import remainder
from enumera.session import fresh_dir
from enumera.sources.tables import read_table


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences in which every source keeps its share."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).drop("ids", "source")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", remainder(F.col("doc_id"), 4) == 2)
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.predict_language(docs.select("doc_id", "held_out", "text"), model)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it meets its group's thresholds."""
    return quality_rules.adaptive_quality(read_table(spark, data_dir, "documents")).drop("lang", "source")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_quality_model(docs.where("NOT held_out").join(labels, "doc_id"))
    return quality_classifier.score_documents(docs, model)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-likelihood of every document under a class-based bigram model learnt from nine tenths of them."""
    held_out = remainder(F.col("doc_id"), 10) == 0
    return class_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out).withColumn("held_out", held_out)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents already hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "removed_lines", "text")


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat a test item, exactly or edited, with the place and the score."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance weight of every document, and the rank of those drawn for their likeness to the test items."""
    drawn = resampling.weigh_and_draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def write_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files; per document their place, number and checksum, read from the files."""
    path = token_files.write_token_files(read_table(spark, data_dir, "documents"), fresh_dir(spark, "token-files"))
    return token_files.token_digests(token_files.read_token_files(spark, path))
