"""Town-level summaries of sale prices and tract context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import homes as H
from plotwise.operators import overlay as O
from plotwise.operators import ranking as R
from plotwise.plans.workload import Workload, home_tracts
from plotwise.session import materialize


def zone_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per town: median and mean sale price plus tract context, dearest first.

    Every current home with a price and location takes the tract and the towns
    whose polygons strictly contain it; a home lying in two rows of one town
    name counts once for that name.  Tract figures (population, density,
    income, poverty and white shares) are averaged over the town's homes, as
    is home age.
    """
    w = Workload(spark, folder)
    homes = w.located("price", "built_year").filter(F.col("price").isNotNull())
    homes = home_tracts(w, homes)
    towns = O.match(homes, w.town_index, "within", out="_towns")
    per_town = towns.select(
        "musa_id", "price", "built_year", "geoid", F.explode(O.distinct_values("_towns", "zonedesc")).alias("zonedesc")
    )
    t = w.tract_attributes.select(
        "geoid",
        "tot_pop",
        "pop_den",
        "med_inc",
        (F.try_divide(F.col("pvty_pop"), F.col("tot_pop")) * 100).alias("pvty_pct"),
        (F.try_divide(F.col("white_pop"), F.col("tot_pop")) * 100).alias("white_pct"),
    )
    rows = materialize(per_town.join(F.broadcast(t), "geoid", "left").withColumn("age", H.age()))
    out = rows.groupBy("zonedesc").agg(
        F.count(F.lit(1)).alias("n_homes"),
        F.avg("price").alias("mean_price"),
        F.avg("tot_pop").alias("mean_tot_pop"),
        F.avg("pop_den").alias("mean_pop_den"),
        F.avg("med_inc").alias("mean_med_inc"),
        F.avg("pvty_pct").alias("mean_pvty_pct"),
        F.avg("white_pct").alias("mean_white_pct"),
        F.avg("age").alias("mean_age"),
    )
    medians = R.exact_quantiles(rows, "price", [0.5], group="zonedesc").select(
        "zonedesc", F.col("quantile").alias("median_price"))
    out = out.join(medians, "zonedesc", "left")
    cols = ["zonedesc", "n_homes", "median_price", "mean_price", "mean_tot_pop", "mean_pop_den", "mean_med_inc",
            "mean_pvty_pct", "mean_white_pct", "mean_age"]
    return out.select(*cols).orderBy(F.desc("median_price"), "zonedesc")
