"""Cleaning and validation of raw demographic update rows.

The rules run in a fixed order: standardise column names, check the required
columns, parse dates (a bad date becomes null, the row stays), parse counts
(junk becomes null, then 0, negatives 0), drop rows without geography, drop
rows whose place names are all digits, drop rows with a malformed pincode.
All of it is row-local, so the chain is one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.functions.dates import parse_day_first
from enumera.functions.numbers import lenient_double
from enumera.functions.text import all_ascii_digits

GEO_COLUMNS = ("state", "district", "pincode")
COUNT_COLUMNS = ("demo_age_5_17", "demo_age_17_")
REQUIRED_COLUMNS = ("date",) + GEO_COLUMNS + COUNT_COLUMNS
PINCODE_PATTERN = r"^[0-9]{5,6}\z"


def standardize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; each space becomes ``_``."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def validate_schema(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail naming the missing required columns; extra columns pass."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def parse_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """``D-M-YYYY`` text to a date; anything else becomes null and the row stays."""
    return df.withColumn(col, parse_day_first(F.col(col)))


def clean_numeric_columns(df: DataFrame, cols=COUNT_COLUMNS) -> DataFrame:
    """Counts become doubles; text that is not a decimal number becomes null."""
    return df.withColumns({c: lenient_double(F.col(c)) for c in cols})


def handle_missing_values(df: DataFrame, geo=GEO_COLUMNS, counts=COUNT_COLUMNS) -> DataFrame:
    """Drop rows lacking any geography column; missing counts become 0."""
    return df.dropna(subset=list(geo)).fillna(0.0, subset=list(counts))


def clip_negative(df: DataFrame, cols=COUNT_COLUMNS) -> DataFrame:
    """Raise negative values to 0; null stays null."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})


def remove_corrupted_geo_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose state or district text is all ASCII digits."""
    return df.filter(~all_ascii_digits("state") & ~all_ascii_digits("district"))


def validate_pincodes(df: DataFrame, col: str = "pincode") -> DataFrame:
    """Keep rows whose pincode text is exactly 5 or 6 digits."""
    return df.filter(F.col(col).rlike(PINCODE_PATTERN))


def clean_demographic(df: DataFrame) -> DataFrame:
    """All cleaning rules in order; no de-duplication or renaming."""
    return (df.transform(standardize_columns)
              .transform(validate_schema)
              .transform(parse_dates)
              .transform(clean_numeric_columns)
              .transform(handle_missing_values)
              .transform(clip_negative)
              .transform(remove_corrupted_geo_rows)
              .transform(validate_pincodes))


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Rows loaded and rows removed by each geography rule, in one pass.

    Each row is charged to the first rule it fails; the counts are
    conditional counts of a single global aggregate (partial per task).
    """
    df = validate_schema(standardize_columns(df), GEO_COLUMNS)
    missing = F.col("state").isNull() | F.col("district").isNull() | F.col("pincode").isNull()
    numeric = all_ascii_digits("state") | all_ascii_digits("district")
    bad_pin = ~F.col("pincode").rlike(PINCODE_PATTERN)
    rule = (F.when(missing, F.lit(1)).when(numeric, F.lit(2)).when(bad_pin, F.lit(3))
            .otherwise(F.lit(0)))
    return (df.select(rule.alias("_rule"))
              .agg(F.count(F.lit(1)).alias("rows_loaded"),
                   F.count_if(F.col("_rule") == 1).alias("removed_missing_geo"),
                   F.count_if(F.col("_rule") == 2).alias("removed_numeric_geo"),
                   F.count_if(F.col("_rule") == 3).alias("removed_bad_pincode"),
                   F.count_if(F.col("_rule") == 0).alias("rows_kept")))
