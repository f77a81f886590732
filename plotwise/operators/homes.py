"""Home records: current versions, sentinel codes, derived attributes.

Sale records arrive with exact copies and with later corrections of the same
``musa_id``; the valid row is the one with the greatest ``last_update``.  The
choice is a ``max_by`` aggregate, which combines map-side, so a key repeated
many times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import crs

#: Year the home age is measured from.
AGE_REFERENCE_YEAR = 2021

#: Columns where the value 0 is a "missing" code.
ZERO_CODED = ("ac", "heating", "built_year", "total_finished_sf", "mainfloor_sf")

#: Numeric attribute columns of the homes table (the key excluded).
NUMERIC_COLUMNS = (
    "price",
    "to_predict",
    "built_year",
    "section_num",
    "quality_code",
    "total_finished_sf",
    "mainfloor_sf",
    "ac",
    "heating",
    "nbr_full_baths",
    "nbr_three_qtr_baths",
    "nbr_half_baths",
    "nbr_rooms_nobath",
    "sale_year",
    "stories",
    "unit_count",
)


def current(homes: DataFrame, key: str = "musa_id", version: str = "last_update") -> DataFrame:
    """One row per key: the row with the greatest version (copies count once)."""
    others = [c for c in homes.columns if c != key]
    latest = homes.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in others])


def with_xy(homes: DataFrame) -> DataFrame:
    """Replace a point ``geometry`` column by its ``x``/``y`` fields (idempotent)."""
    if "geometry" not in homes.columns:
        return homes
    cols = []
    for c in homes.columns:
        if c == "geometry":
            cols += [F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y")]
        else:
            cols.append(F.col(c))
    return crs.assign(homes.select(*cols), crs.system_of(homes, "geometry"), "x", "y")


def located(homes: DataFrame) -> DataFrame:
    """Current homes with a location, as ``x``/``y`` columns."""
    return with_xy(current(homes)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def zero_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != 0, c)


def sentinel_to_null(homes: DataFrame, columns: Iterable[str] = ("ac", "heating")) -> DataFrame:
    """Turn the missing code 0 into null in the given columns; others unchanged."""
    return homes.withColumns({c: zero_to_null(c) for c in columns})


def age(built_year: str = "built_year") -> Column:
    """Age in the reference year; a built year of 0 or null gives null."""
    return (F.lit(AGE_REFERENCE_YEAR) - zero_to_null(built_year)).cast("int")


def total_bath() -> Column:
    """Unweighted count of full, three-quarter and half baths; null if any is null."""
    return (F.col("nbr_full_baths") + F.col("nbr_three_qtr_baths") + F.col("nbr_half_baths")).cast("int")


def clean(homes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current rows with zero codes made null, split into (located, quarantine).

    Accepts raw records (point ``geometry``) or its own output (``x``/``y``),
    so running it again on its output changes nothing.
    """
    rows = with_xy(current(homes))
    rows = rows.withColumns({c: zero_to_null(c) for c in ZERO_CODED if c in rows.columns})
    has_location = F.col("x").isNotNull() & F.col("y").isNotNull()
    return rows.filter(has_location), rows.filter(~has_location)


def complete_cases(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.dropna(how="any")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "musa_id") -> DataFrame:
    """Rows whose key is not listed in ``ids`` (a one-column DataFrame of keys)."""
    return df.join(ids.select(F.col(ids.columns[0]).alias(key)).distinct(), key, "left_anti")


def highest_priced(homes: DataFrame, key: str = "musa_id") -> DataFrame:
    """Keys of the labelled home(s) with the highest price (the usual outlier)."""
    labelled = homes.filter((F.col("to_predict") == 0) & F.col("price").isNotNull())
    top = labelled.agg(F.max("price")).first()[0]
    return labelled.filter(F.col("price") == F.lit(top)).select(key)
