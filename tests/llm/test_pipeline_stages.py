"""Every filtering stage of the corpus pipeline on odd rows and on an empty table.

The rows added here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["score", "removed_lines", "class_id", "label"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_takes_odd_rows(spark, small_dir, name, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.limit(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    first = docs.orderBy("doc_id").limit(1)
    docs = docs.unionByName(odd).unionByName(first).unionByName(first.withColumn("text", F.lit("")))
    docs = docs.withColumns({c: F.lit("own") for c in COLUMNS})
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert 0 < kept.count() <= docs.count()
    assert kept.select(COLUMNS).distinct().collect() == [("own",) * len(COLUMNS)]
    assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert stage(spark, docs.limit(0), small_dir).count() == 0
