import math
import os

from pyspark.sql import functions as F

from plotwise.operators import regression as REG
from plotwise.streaming import scoring


def test_latest_score_of_each_landed_home(spark, sf_small, out_dir):
    homes = spark.read.parquet(os.path.join(sf_small, "homes.parquet"))
    cols = ["quality_code", "total_finished_sf"]
    model = REG.fit(homes.filter("to_predict = 0"), "price", cols)
    landing = os.path.join(out_dir, "landing")
    batch = homes.orderBy("musa_id", "last_update").limit(50).dropDuplicates(["musa_id"])
    batch.write.parquet(os.path.join(landing, "part1"))
    batch.write.parquet(os.path.join(landing, "part2"))  # the same records delivered twice
    stream = scoring.landed_homes(spark, os.path.join(landing, "*"), homes.schema)
    q = scoring.start(scoring.score_stream(stream, model), os.path.join(out_dir, "scores"),
                      os.path.join(out_dir, "ckpt"), available_now=True)
    q.awaitTermination(120)
    got = scoring.latest(spark.read.parquet(os.path.join(out_dir, "scores")))
    want = batch.dropDuplicates(["musa_id", "last_update"]).select("musa_id", model.prediction().alias("p"))
    rows = got.join(want, "musa_id").collect()
    assert got.count() == want.count() == len(rows)
    assert all(math.isclose(r["predicted"], r["p"]) for r in rows if r["p"] is not None)
    assert got.filter(F.col("predicted").isNull()).count() == want.filter(F.col("p").isNull()).count()


def test_stream_scores_a_record_older_than_all_before(spark, sf_small, out_dir):
    homes = spark.read.parquet(os.path.join(sf_small, "homes.parquet"))
    model = REG.fit(homes.filter("to_predict = 0"), "price", ["quality_code"])
    landing, scores, ckpt = (os.path.join(out_dir, d) for d in ("landing", "scores", "ckpt"))
    one = homes.filter("quality_code is not null").limit(1).drop("musa_id", "last_update")
    for musa_id, day in ((1, "2021-06-01"), (2, "2019-01-01")):  # the second lands later but is older
        made = one.select(F.lit(musa_id).cast("long").alias("musa_id"), F.to_timestamp(F.lit(day)).alias("last_update"), "*")
        made.select(*homes.columns).write.parquet(os.path.join(landing, f"part{musa_id}"))
        stream = scoring.landed_homes(spark, os.path.join(landing, "*"), homes.schema)
        scoring.start(scoring.score_stream(stream, model), scores, ckpt, available_now=True).awaitTermination(120)
    assert {r["musa_id"] for r in spark.read.parquet(scores).collect()} == {1, 2}
