"""End-to-end jobs: files in, files out.

Each job writes into a folder of its own (by default a fresh one under the
session's checkpoint directory) and returns its main table read back from
what it wrote, so later steps start from the written files instead of
recomputing the lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from enumera.operators import cleaning
from enumera.operators.anomaly import detect_anomalies
from enumera.operators.biometric import region_map, shaded_regions, with_strict_dates
from enumera.operators.demographic import pincode_features, top_migration_pincodes
from enumera.operators.features import engineer_features
from enumera.operators.places import district_census
from enumera.plans.biometric import merge_district_duplicates, normalize_geography, state_biometric
from enumera.plans.demographic import DEMOGRAPHIC_FEATURES_SQL
from enumera.plans.enrolment import typed_enrolment
from enumera.session import fresh_dir
from enumera.sources.files import list_folder, parquet_sink, tolerant_shard_scan, write_result
from enumera.sources.tables import BIOMETRIC, DEMOGRAPHIC, REGION_OUTLINES, read_table, table_path

log = logging.getLogger(__name__)

BIOMETRIC_COLUMNS = ["row_id", "source_file", "date", "state", "district", "pincode", "bio_age_5_17", "bio_age_17_"]


def demographic_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             contamination: float = 0.001, hotspots: int = 50, as_csv: bool = False) -> DataFrame:
    """Clean and enrich demographic rows; write features, anomalies and hotspots, on request as CSV too.

    Fails naming any missing required column; logs the cleaning audit.
    """
    out_dir = out_dir or fresh_dir(spark, "demographic_analysis")
    raw = read_table(spark, data_dir, DEMOGRAPHIC)
    cleaning.validate_schema(cleaning.standardize_columns(raw))
    audit = cleaning.cleaning_audit(raw).first().asDict()
    log.info("cleaning audit: %s", audit)
    features = write_result(engineer_features(cleaning.clean_demographic(raw)), f"{out_dir}/features", as_csv)
    anomalies = detect_anomalies(pincode_features(features), contamination=contamination)
    write_result(anomalies, f"{out_dir}/anomalies", as_csv)
    write_result(top_migration_pincodes(features, hotspots), f"{out_dir}/hotspots", as_csv)
    return features


def biometric_shard_load(spark: SparkSession, data_dir: str, paths: list[str] | None = None) -> DataFrame:
    """All readable biometric shards as one typed table; skipped shards are logged.

    Without ``paths``, every file of the table's folder is a shard.
    """
    table = table_path(data_dir, BIOMETRIC)
    paths = paths or list_folder(spark, table)
    load = tolerant_shard_scan(spark, paths, fmt="parquet")
    for path, reason in load.skipped:
        log.warning("skipped shard %s: %s", path, reason)
    frame = with_strict_dates(load.frame)
    return frame.select(*[c for c in BIOMETRIC_COLUMNS if c in frame.columns])


def enrolment_to_typed_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed enrolment table; an unreadable date or null count fails."""
    out_path = out_path or fresh_dir(spark, "typed_enrolment")
    parquet_sink(typed_enrolment(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def csv_to_parquet(spark: SparkSession, csv_path, out_path: str, dayfirst: bool = True) -> DataFrame:
    """Raw enrolment CSV to typed Parquet: mixed dates, 32-bit counts (a missing count fails)."""
    from enumera.operators.enrolment import enrolment_to_typed
    from enumera.sources.files import csv_scan

    parquet_sink(enrolment_to_typed(csv_scan(spark, csv_path), dayfirst), out_path)
    return spark.read.parquet(out_path)


def normalize_geography_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write biometric rows with canonical names to a new path, never over the input."""
    out_path = out_path or fresh_dir(spark, "biometric_places")
    source = table_path(data_dir, BIOMETRIC).rstrip("/")
    if out_path.rstrip("/") == source or out_path.rstrip("/").startswith(source + "/"):
        raise ValueError("the output path must differ from the input")
    parquet_sink(normalize_geography(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def merge_district_duplicates_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                  state: str | None = None) -> DataFrame:
    """Write one state's merged enrolment rows and, beside them, its district census, which is logged too."""
    out_path = out_path or fresh_dir(spark, "merged_districts")
    parquet_sink(merge_district_duplicates(spark, data_dir, state), out_path)
    merged = spark.read.parquet(out_path)
    parquet_sink(district_census(merged), f"{out_path}-census")
    census = spark.read.parquet(f"{out_path}-census").first()
    log.info("%d districts: %s", census["district_count"], ", ".join(census["districts"]))
    return merged


def region_map_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draw biometric updates per region: write the table of regions and, as SVG text, the map."""
    out_dir = out_dir or fresh_dir(spark, "region_map")
    regions = shaded_regions(read_table(spark, data_dir, REGION_OUTLINES), state_biometric(spark, data_dir))
    parquet_sink(regions, f"{out_dir}/regions")
    regions = spark.read.parquet(f"{out_dir}/regions")
    region_map(regions).write.text(f"{out_dir}/map")
    return regions.drop("path")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

DEMOGRAPHIC_ANALYSIS_JOB_SQL = DEMOGRAPHIC_FEATURES_SQL

BIOMETRIC_SHARD_LOAD_SQL = """
SELECT row_id, source_file, CAST(strptime(date, '%d-%m-%Y') AS DATE) AS date, state, district, pincode,
       bio_age_5_17, bio_age_17_
FROM biometric_rows
"""
