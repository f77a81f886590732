"""Global and per-group ranks without a single-partition window.

Ranks over a whole table are computed the way a distributed sort numbers its
output: the rows are range-partitioned and sorted, each row gets its partition
index and position, the frame is checkpointed (so the numbering is fixed even
if a task is re-run), and per-partition counts give each partition's offset.
Only one number per partition reaches the driver.

Per-group ranks subtract each group's first global rank, so a group that holds
a third of all rows is still spread over many tasks.  Equal-count classes and
folds are built on these ranks.  Exact quantiles and stratified splits need no ranks of
all rows: they are selected from a short range of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.session import materialize

_POS_BITS = 33

#: Quantile sketches are off by at most one rank in this many.
SKETCH_ACCURACY = 2_000
#: Smallest group whose quantiles are narrowed to a range by the sketch.
NARROWED_FROM = 10 * SKETCH_ACCURACY
#: Hexadecimal digits of a seeded order that rows are counted by.
ORDER_DIGITS = 3
#: Most strata whose ends are broadcast to the rows.
MAX_BROADCAST = 1_000_000


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties in input order).

    Give ``order`` a unique tiebreaker (such as the key) for a reproducible rank.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftrightunsigned(F.col("_mid"), _POS_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).count().collect()
    if not counts:
        return ordered.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    n_parts = max(r["_pid"] for r in counts) + 1
    sizes = [0] * n_parts
    for r in counts:
        sizes[r["_pid"]] = r["count"]
    offsets, acc = [], 0
    for s in sizes:
        offsets.append(acc)
        acc += s
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (pid + 1).cast("int"))
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return ordered.withColumn(name, (offset + pos + 1).cast("long")).drop("_mid")


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column | str], name: str = "rank",
                   size_name: str = "group_n") -> DataFrame:
    """Add 1-based rank within ``group`` (a non-null key column) and the group size."""
    ranked = global_rank(df, [F.col(group), *order], "_g")
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias(size_name))
    out = ranked.join(starts, group)
    return out.withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("long")).drop("_g", "_start")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    With sorted non-null values v1..vn, h = (n - 1) p + 1 and the result is
    v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).  Returns
    (group?, prob, quantile); a group with no values is absent.

    A sketch with a proven rank error first narrows each quantile to a short range of
    values.  Only distinct values of that range are sorted; all below it are counted.
    """
    g = group or "_all"
    base = df.select((F.col(group) if group else F.lit(0)).alias(g), F.col(value).cast("double").alias("_v")).filter("_v is not null")
    margin = 2.0 / SKETCH_ACCURACY
    asked = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = base.groupBy(g).agg(F.count("*").alias("_n"), F.percentile_approx("_v", F.array(*map(F.lit, asked)), SKETCH_ACCURACY).alias("_s"))
    # In a small group the margin is under one rank, so its range is all values.
    narrow = F.col("_n") >= NARROWED_FROM
    wanted = [
        F.struct(
            F.lit(float(p)).alias("prob"), ((F.col("_n") - 1) * float(p) + 1).alias("h"),
            F.when(narrow & F.lit(p > margin), F.col("_s")[2 * i]).otherwise(float("-inf")).alias("lo"),
            F.when(narrow & F.lit(p < 1 - margin), F.col("_s")[2 * i + 1]).otherwise(float("inf")).alias("hi"),
        )
        for i, p in enumerate(probs)
    ]
    ranges = materialize(sketch.select(g, "_n", F.array(*wanted).alias("_w")))
    # One row for each value in a range, and a null one that counts the values below it.
    if group:
        ranged = base.join(ranges, g)
    else:  # one row, which needs no join
        only = ranges.first()
        if only is None:
            return ranges.select(F.lit(0.0).alias("prob"), F.lit(0.0).alias("quantile"))
        wanted = [F.struct(*[F.lit(v).alias(k) for k, v in w.asDict().items()]) for w in only["_w"]]
        ranged = base.withColumns({"_n": F.lit(only["_n"]), "_w": F.array(*wanted)})
    rows = ranged.select(g, "_n", "_v", F.explode(F.filter("_w", lambda w: F.col("_v") <= w["hi"])).alias("w"))
    inside = F.when(F.col("_v") >= F.col("w.lo"), F.col("_v"))
    counts = rows.groupBy(g, "_n", "w.prob", "w.h", inside.alias("_v")).agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(g, "prob").orderBy(F.col("_v").asc_nulls_first()))
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_v")))
    low = F.floor("h")
    ends = counts.withColumn("_upto", upto).groupBy(g, "_n", "prob", "h").agg(
        at(low).alias("_lo"), at(F.least(low + 1, F.col("_n"))).alias("_hi"))
    quantile = F.col("_lo") + (F.col("h") - low) * (F.col("_hi") - F.col("_lo"))
    return ends.select(*([g] if group else []), "prob", quantile.alias("quantile"))


def equal_count_class(position: Column, n: Column, classes: int) -> Column:
    """Class (1..classes) of the 1-based ``position`` among ``n`` sorted rows.

    The first ``n mod classes`` classes hold one extra row, filled in order.
    """
    q = F.floor(n / classes)
    r = n % classes
    big = r * (q + 1)
    return F.when(position <= big, F.ceil(position / (q + 1))).otherwise(r + F.ceil((position - big) / q)).cast("int")


def quantile_classes(df: DataFrame, value: str, key: str, classes: int = 5, name: str = "price_class") -> DataFrame:
    """Equal-count classes of ``value`` (ties by ``key``); null values get null."""
    present = df.filter(F.col(value).isNotNull())
    ranked = global_rank(present, [F.col(value), F.col(key)], "_pos")
    n = ranked.count()
    classed = ranked.withColumn(name, equal_count_class(F.col("_pos"), F.lit(n), classes)).drop("_pos")
    missing = df.filter(F.col(value).isNull()).withColumn(name, F.lit(None).cast("int"))
    return classed.unionByName(missing)


def seeded_order(key: str, seed: int) -> Column:
    """Reproducible pseudo-random order of keys: md5 of 'seed:key'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def null_label(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NA"))


def stratified_split(df: DataFrame, strata: Sequence[str], key: str, p: float = 0.75, seed: int = 3939,
                     name: str = "is_train") -> DataFrame:
    """Mark ceil(p * n) rows of each stratum as training, chosen by a seeded order.

    The stratum key joins the stratum columns with spaces, a null printed as
    'NA', so nulls form their own stratum value.

    The rows are neither sorted nor moved: counts by the first digits of the order find
    the digits at which a stratum's training part ends, and only rows with these are ranked.
    """
    keyed = df.withColumn("stratum", F.concat_ws(" ", *[null_label(F.col(c)) for c in strata]))
    drawn = keyed.withColumn("_order", F.coalesce(seeded_order(key, seed), F.lit("")))
    digits = F.substring("_order", 1, ORDER_DIGITS).alias("_digits")
    counts = drawn.groupBy("stratum", digits).agg(F.count("*").alias("_c"))
    whole = Window.partitionBy("stratum")
    counts = counts.withColumns({"_upto": F.sum("_c").over(whole.orderBy("_digits")), "_n": F.sum("_c").over(whole)})
    wanted = F.ceil(F.col("_n") * F.lit(p))
    ends = counts.filter((F.col("_upto") >= wanted) & (F.col("_upto") - F.col("_c") < wanted))
    ends = _few_broadcast(materialize(ends.select("stratum", "_digits", (wanted - F.col("_upto") + F.col("_c")).alias("_left"))))
    last = drawn.select("stratum", "_order", digits).join(ends, ["stratum", "_digits"]).groupBy("stratum", "_left", "_order").count()
    last = last.withColumn("_upto", F.sum("count").over(whole.orderBy("_order")))
    last = materialize(last.filter((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("count") < F.col("_left"))))
    if last.filter(F.col("_upto") > F.col("_left")).isEmpty():
        cuts = _few_broadcast(last.select("stratum", F.col("_order").alias("_last")))
        return drawn.join(cuts, "stratum", "left").withColumn(name, F.coalesce(F.col("_order") <= F.col("_last"), F.lit(False))).drop("_order", "_last")
    # Rows that share a key lie on both sides of an end, so rows have to be told apart by rank.
    ranked = rank_in_groups(keyed, "stratum", [seeded_order(key, seed), F.col(key)], "_r", "_n")
    train = F.col("_r") <= F.ceil(F.col("_n") * F.lit(p))
    return ranked.withColumn(name, train).drop("_r", "_n")


def _few_broadcast(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST else rows


def balanced_folds(df: DataFrame, value: str, key: str, folds: int, name: str = "fold") -> DataFrame:
    """Deal rows to folds 1..folds round-robin in order of ``value`` (ties by key).

    Sizes differ by at most one and every fold spans the value's range.
    """
    ranked = global_rank(df, [F.col(value), F.col(key)], "_pos")
    return ranked.withColumn(name, (((F.col("_pos") - 1) % folds) + 1).cast("int")).drop("_pos")
