"""Census extract in long form (one row per tract, variable and vintage) to wide.

The extract is pivoted with an explicit list of variable codes, so Spark needs
no extra pass to discover them; repeated rows collapse inside the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vintage used for every tract attribute.
CENSUS_YEAR = 2019

#: Code marking a suppressed estimate.
SUPPRESSED = -666666666.0

#: Output column name for each census table code (estimates only).
VARIABLES = {
    "tot_pop": "B01001_001",
    "empl_pop": "B23025_004",
    "med_inc": "B06011_001",
    "pvty_pop": "B06012_002",
    "white_pop": "B02001_002",
    "vac_occ": "B25002_003",
    "own_occ_bach": "B25013_006",
    "tt_work": "B08013_001",
    "sci_bach": "B15012_009",
}


def estimates_wide(estimates: DataFrame, variables: dict[str, str] | None = None, year: int = CENSUS_YEAR) -> DataFrame:
    """(geoid, one column per variable) for one vintage; suppressed values null."""
    variables = variables or VARIABLES
    codes = list(variables.values())
    value = F.when(F.col("estimate") != SUPPRESSED, F.col("estimate"))
    rows = estimates.filter((F.col("year") == year) & F.col("variable").isin(codes)).select("geoid", "variable", value.alias("v"))
    wide = rows.groupBy("geoid").pivot("variable", codes).agg(F.max("v"))
    return wide.select("geoid", *[F.col(code).cast("double").alias(name) for name, code in variables.items()])


def census_wide(estimates: DataFrame, shapes: DataFrame, variables: dict[str, str] | None = None) -> DataFrame:
    """One row per tract boundary with its estimates (nulls when it has none)."""
    wide = estimates_wide(estimates, variables)
    return shapes.select("geoid", "geometry").join(wide, "geoid", "left").select(
        "geoid", *[c for c in wide.columns if c != "geoid"], "geometry"
    )
