"""Incremental demographic cleaning and running daily biometric totals.

Both read Parquet shards as a file stream in arrival order and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off:
the cleaned table is written by the file sink, whose commit log makes each
shard land exactly once; the daily totals live in the state store (one row
per calendar day, so state stays small however many rows arrive) and every
micro-batch writes a snapshot into a new attempt folder under its batch id;
readers take the newest completed attempt of the highest batch, so a
replayed batch neither duplicates nor deletes anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.operators import cleaning
from enumera.operators.biometric import ADULT, CHILD, with_strict_dates


def _stream(spark: SparkSession, source: str, glob: str | None, max_files: int | None) -> DataFrame:
    sample = spark.read.option("pathGlobFilter", glob).parquet(source) if glob else spark.read.parquet(source)
    reader = spark.readStream.schema(sample.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


def clean_demographic_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                             glob: str | None = None, max_files: int | None = None):
    """Start the stream that cleans arriving rows and appends kept ones.

    Fails at once, naming them, if required columns are missing.  Returns the
    started query; with ``availableNow`` it stops after the shards present.
    """
    rows = _stream(spark, source, glob, max_files)
    cleaning.validate_schema(cleaning.standardize_columns(rows))
    cleaned = cleaning.clean_demographic(rows)
    return (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table_path))


def demographic_incremental_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                                   glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the cleaning stream over the shards present and return the clean table."""
    query = clean_demographic_stream(spark, source, table_path, checkpoint, glob, max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(table_path)


def _snapshot_writer(snapshots: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{snapshots}/batch={batch_id:012d}/attempt={attempt}")
    return write


def daily_totals_stream(spark: SparkSession, source: str, snapshots: str, checkpoint: str,
                        glob: str | None = None, max_files: int | None = None):
    """Start the stream that keeps per-date band sums of all rows seen so far.

    No watermark: a row counts whenever it arrives, late rows and copies too.
    """
    rows = with_strict_dates(_stream(spark, source, glob, max_files))
    totals = rows.groupBy("date").agg(F.coalesce(F.sum(CHILD), F.lit(0)).cast("long").alias(CHILD),
                                      F.coalesce(F.sum(ADULT), F.lit(0)).cast("long").alias(ADULT))
    return (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_snapshot_writer(snapshots)).trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The most recent snapshot of the daily totals, with their sum."""
    from enumera.sources.files import _hadoop_path

    fs, root = _hadoop_path(spark, snapshots)
    jvm = spark.sparkContext._jvm
    batches = sorted((st.getPath() for st in fs.listStatus(root) if st.getPath().getName().startswith("batch=")),
                     key=lambda p: p.getName(), reverse=True)
    for batch in batches:
        done = sorted((st.getPath() for st in fs.listStatus(batch)
                       if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))),
                      key=lambda p: p.getName())
        if done:
            latest = spark.read.parquet(done[-1].toString())
            break
    else:
        raise RuntimeError("no batch has completed yet")
    return latest.withColumn("total", F.col(CHILD) + F.col(ADULT))


def biometric_daily_stream(spark: SparkSession, source: str, snapshots: str, checkpoint: str,
                           glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the daily-totals stream over the shards present and return the totals."""
    query = daily_totals_stream(spark, source, snapshots, checkpoint, glob, max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_snapshot(spark, snapshots)
