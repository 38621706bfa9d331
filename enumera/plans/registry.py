"""Loads the registries' CSV exports, into one activity table or into the tables that all jobs read."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enumera.functions.dates import parse_mixed
from enumera.functions.numbers import lenient_double
from enumera.session import fresh_dir
from enumera.sources.tables import table_path

log = logging.getLogger(__name__)

# Where each registry keeps the counts of the activity table.
COUNTS = {
    "enrolment": {"age_0_5": "age_0_5", "age_5_17": "age_5_17", "adults": "age_18_greater"},
    "demographic": {"age_5_17": "demo_age_5_17", "adults": "demo_age_17_"},
    "biometric": {"age_5_17": "bio_age_5_17", "adults": "bio_age_17_"},
}

# Columns of the registry tables that are numbers; all others are text.
NUMBERS = {"row_id": "bigint", "age_0_5": "int", "age_5_17": "int", "age_18_greater": "int",
           "bio_age_5_17": "bigint", "bio_age_17_": "bigint"}


def typed_activity(exported: DataFrame, registry: str) -> DataFrame:
    """Exported text rows of one registry with dates and counts; unreadable values become null."""
    counts = COUNTS[registry]
    missing = F.lit(None).cast("double")
    return exported.select(
        F.lit(registry).alias("registry"), F.col("row_id").cast("long").alias("row_id"), "source_file",
        parse_mixed("date").alias("date"), "state", "district", "pincode",
        *[(lenient_double(counts[c]) if c in counts else missing).alias(c) for c in ("age_0_5", "age_5_17", "adults")])
