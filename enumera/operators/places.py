"""Place-name canonicalisation.

Raw names differ in case, surrounding and inner white space, ``&`` against
``and``, old spellings and aliases.  The lookup tables that fix them are
joined to the rows.  Spark broadcasts a lookup that its own size check finds
small, so that the facts stay where they are, and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enumera.functions.text import collapse_ws, py_strip, py_title


def look_up(df: DataFrame, table: DataFrame, keys: dict[str, str], value: str, out: str) -> DataFrame:
    """Add ``out``: the table's ``value`` for the row, null if it has none.

    ``keys`` maps the table's key columns to the row's.  Entries with a null
    part are ignored; the least value by code point wins when a key has several.
    """
    entries = table.dropna(subset=[*keys, value]).groupBy(*keys).agg(F.min(value).alias(out))
    renamed = entries.withColumnsRenamed({k: f"_{out}_{k}" for k in keys})
    match = [df[column] == renamed[f"_{out}_{key}"] for key, column in keys.items()]
    return df.join(renamed, match, "left").select(*[df[f"`{c}`"] for c in df.columns], renamed[out])


def normalize_state(df: DataFrame, state_aliases: DataFrame, col: str = "state") -> DataFrame:
    """Strip, Python title case, then the alias's canonical name; nulls pass."""
    named = df.withColumn("_name", py_title(py_strip(F.col(col))))
    fixed = look_up(named, state_aliases, {"alias": "_name"}, "state", "_fix")
    return fixed.withColumn(col, F.coalesce("_fix", "_name")).drop("_name", "_fix")


def normalize_district_text(c) -> Column:
    """Lower-case, strip, ``&`` to ``and`` (no spaces added), collapse white space."""
    col = c if isinstance(c, Column) else F.col(c)
    return collapse_ws(F.replace(py_strip(F.lower(col)), F.lit("&"), F.lit("and")))


def district_lower_key(c) -> Column:
    """Lower-case, stripped, white-space runs collapsed (no ``&`` rewrite)."""
    col = c if isinstance(c, Column) else F.col(c)
    return collapse_ws(py_strip(F.lower(col)))


def fix_district(df: DataFrame, district_aliases: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the fix of district ``key`` in the row's state, else the one for any state, else null."""
    scoped = look_up(df, district_aliases, {"state": "state", "alias": key}, "district", "_scoped")
    anywhere = district_aliases.filter(F.col("state").isNull())
    both = look_up(scoped, anywhere, {"alias": key}, "district", "_anywhere")
    return both.withColumn(out, F.coalesce("_scoped", "_anywhere")).drop("_scoped", "_anywhere")


def normalize_geography(df: DataFrame, state_aliases: DataFrame, district_aliases: DataFrame,
                        district_col: str | None = None) -> DataFrame:
    """Canonical state and district names; other columns pass unchanged.

    The district column is the first whose name contains ``district`` unless
    given.  Without a ``state`` column both steps are skipped.
    """
    if "state" not in df.columns:
        return df
    if district_col is None:
        district_col = next((c for c in df.columns if "district" in c.lower()), None)
    out = normalize_state(df, state_aliases)
    if district_col is None:
        return out
    keyed = out.withColumn("_text", normalize_district_text(F.col(district_col)))
    fixed = fix_district(keyed, district_aliases, "_text", "_district")
    return fixed.withColumn(district_col, py_title(F.coalesce("_district", "_text"))).drop("_text", "_district")


def canonical_districts(df: DataFrame, district_aliases: DataFrame) -> DataFrame:
    """District spellings of canonical states: the state's fix, the any-state fix, else title case."""
    fixed = fix_district(df.withColumn("_key", district_lower_key(F.col("district"))), district_aliases, "_key", "_fix")
    return fixed.withColumn("district", F.coalesce(F.col("_fix"), py_title("_key"))).drop("_key", "_fix")


def merge_district_duplicates(typed: DataFrame, state: str, state_aliases: DataFrame,
                              district_aliases: DataFrame) -> DataFrame:
    """Keep one canonical state, canonicalise its districts, merge equal keys.

    The merge is a grouped sum on (date, state, district, pincode), combined
    map-side before its shuffle.
    """
    rows = normalize_state(typed, state_aliases).filter(F.col("state") == state)
    ages = ["age_0_5", "age_5_17", "age_18_greater"]
    return (canonical_districts(rows, district_aliases).groupBy("date", "state", "district", "pincode")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ages]))


def district_census(merged: DataFrame) -> DataFrame:
    """Number and code-point sorted list of distinct districts."""
    return merged.agg(F.count_distinct("district").alias("district_count"),
                      F.sort_array(F.collect_set("district")).alias("districts"))


def clean_place_columns(df: DataFrame) -> DataFrame:
    """``state_clean`` and ``district_clean``: stripped and title-cased names."""
    district = F.col("district") if "district" in df.columns else F.lit("Unknown")
    return df.withColumns({"state_clean": py_title(py_strip(F.col("state"))),
                           "district_clean": py_title(py_strip(district))})


def resolve_multi_state_districts(df: DataFrame, district_homes: DataFrame, state: str = "state_clean",
                                  district: str = "district_clean") -> DataFrame:
    """Force the state of districts whose home state is fixed."""
    homed = look_up(df, district_homes, {"district": district}, "state", "_home")
    return homed.withColumn(state, F.coalesce("_home", state)).drop("_home")


def state_join_key(c) -> Column:
    """Upper-cased, stripped name used to match boundary regions to states."""
    return F.upper(py_strip(c if isinstance(c, Column) else F.col(c)))


def renamed_districts(df: DataFrame, district_aliases: DataFrame) -> DataFrame:
    """Strip and title-case ``district``, then apply the any-state renames."""
    renames = (district_aliases.filter(F.col("state").isNull())
               .select(py_title(py_strip("alias")).alias("alias"), F.col("district").alias("new_name")))
    named = df.withColumn("district", py_title(py_strip("district")))
    fixed = look_up(named, renames, {"alias": "district"}, "new_name", "_fix")
    return fixed.withColumn("district", F.coalesce("_fix", "district")).drop("_fix")
