"""Score home records as they land, with the coefficients of a fitted model.

Sale records arrive as Parquet files in a landing folder.  The stream drops
no record, however old: each one is scored as it lands, with the model's linear
score as a column expression, no state and no Python in the per-row path.  A home
delivered again or corrected later has several scores; ``latest`` picks the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plotwise.operators import homes as H
from plotwise.operators.regression import OlsFit


def landed_homes(spark: SparkSession, folder: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """Streaming DataFrame of the home records written into ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def score_stream(records: DataFrame, model: OlsFit) -> DataFrame:
    """(musa_id, last_update, predicted) for each newly delivered record.

    ``records`` is a streaming (or batch) DataFrame with the homes columns.
    """
    derived = records.withColumns({"age": H.age(), "total_bath": H.total_bath()})
    return derived.select("musa_id", "last_update", model.prediction().alias("predicted"))


def latest(scores: DataFrame) -> DataFrame:
    """One row per home from the written scores: that of its latest record."""
    return scores.groupBy("musa_id").agg(
        F.max("last_update").alias("last_update"), F.max_by("predicted", "last_update").alias("predicted")
    )


def start(scores: DataFrame, out_folder: str, checkpoint: str, available_now: bool = False):
    """Append scores to a Parquet folder; the checkpoint makes restarts exactly-once."""
    writer = scores.writeStream.format("parquet").option("path", out_folder).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
