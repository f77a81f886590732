"""Writers for job outputs: CSV predictions and model tables.

Each writer takes a destination folder and returns the rows as read back from
it, so callers hold exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """CSV folder with a header line, plain decimals and empty fields for nulls.

    Doubles are written as fixed-point decimals (never in exponent form).
    """
    plain = df.select(*[
        F.col(f.name).cast(T.DecimalType(38, 6)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name) for f in df.schema.fields
    ])
    plain.write.option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Parquet folder; returns the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
