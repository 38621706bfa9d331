"""Table access.

Tables live as ``<name>.parquet`` under a data folder.  Readers only declare
the scan; Catalyst prunes the columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEMOGRAPHIC = "demographic_rows"
BIOMETRIC = "biometric_rows"
ENROLMENT = "enrolment_rows"
STATE_ALIASES = "state_aliases"
DISTRICT_ALIASES = "district_aliases"
DISTRICT_HOMES = "district_homes"
REGION_SHAPES = "region_shapes"
REGION_OUTLINES = "region_outlines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, path: str, date_col: str = "date",
                 date_parser=None) -> DataFrame:
    """Read Parquet; parse ``date_col`` only if it is not a date already."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType

    from enumera.functions.dates import parse_day_first_strict

    df = spark.read.parquet(path)
    if date_col in df.columns and not isinstance(df.schema[date_col].dataType, DateType):
        parser = date_parser or parse_day_first_strict
        df = df.withColumn(date_col, parser(F.col(date_col)))
    return df
