"""Streaming queries over a data folder: each table is read as a file stream."""

from __future__ import annotations

from enumera.plans.biometric import DAILY_BIOMETRIC_SQL
from enumera.plans.demographic import CLEAN_DEMOGRAPHIC_SQL
from enumera.session import fresh_dir
from enumera.sources.tables import BIOMETRIC, DEMOGRAPHIC
from enumera.streaming import ingest


def _arrivals(data_dir: str, name: str) -> str:
    """The table's files, be it one file, a folder of part files, or several of either."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def demographic_incremental_ingest(spark, data_dir, out_dir: str | None = None):
    """Stream the demographic table through the cleaning rules into a clean table."""
    out_dir = out_dir or fresh_dir(spark, "demographic_ingest")
    return ingest.demographic_incremental_ingest(spark, _arrivals(data_dir, DEMOGRAPHIC), f"{out_dir}/table", f"{out_dir}/checkpoint")


def biometric_daily_stream(spark, data_dir, out_dir: str | None = None):
    """Stream the biometric table into running national daily totals."""
    out_dir = out_dir or fresh_dir(spark, "biometric_daily")
    return ingest.biometric_daily_stream(spark, _arrivals(data_dir, BIOMETRIC), f"{out_dir}/snapshots", f"{out_dir}/checkpoint")


# Reference SQL: once the whole table has arrived, the streams equal the batch results.
DEMOGRAPHIC_INCREMENTAL_INGEST_SQL = CLEAN_DEMOGRAPHIC_SQL
BIOMETRIC_DAILY_STREAM_SQL = DAILY_BIOMETRIC_SQL
