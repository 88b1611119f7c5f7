"""Exact, linearly interpolated quantiles without a single-task merge.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer. Here the work stays distributed:

1. values collapse to (column, value, count) with a grouped aggregate;
2. a mergeable sketch gives each column ``buckets`` - 1 cut points, which
   split the distinct values into ordered buckets;
3. bucket totals (at most columns x buckets rows) give running offsets;
4. only the buckets that hold a wanted rank are ranked exactly, each by its
   own window task.

The quantile at p is the value at 0-based position p * (n - 1), interpolated
between the two neighbouring order statistics, as in the common definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Columns with at most this many distinct values are summarised by one grouped
# ``percentile`` aggregate (each task holds one column's distinct values);
# larger ones take the bucketed plan.
SMALL_DISTINCT = 1_000_000


def exact_quantiles(long: DataFrame, probs: list[float], buckets: int = 128, accuracy: int = 1000,
                    small_distinct: int = SMALL_DISTINCT) -> DataFrame:
    """(column, p, n, q) for non-null (column, value) rows; columns without
    values give no rows. The plan per column is chosen by its checked
    (approximate) number of distinct values."""
    sizes = long.groupBy("column").agg(F.approx_count_distinct("value", 0.05).alias("d")).collect()
    big = [r["column"] for r in sizes if r["d"] > small_distinct]
    small = long.where(~F.col("column").isin(big)) if big else long
    grouped = small.groupBy("column").agg(F.count("*").alias("n"), F.percentile("value", [float(p) for p in probs]).alias("qs"))
    few = grouped.select("column", F.posexplode("qs").alias("i", "q"), "n").select(
        "column", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "n", "q"
    )
    if not big:
        return few
    return few.unionByName(bucketed_quantiles(long.where(F.col("column").isin(big)), probs, buckets, accuracy))


def bucketed_quantiles(long: DataFrame, probs: list[float], buckets: int = 128, accuracy: int = 1000) -> DataFrame:
    """The bucketed exact plan for columns with very many distinct values."""
    vc = long.groupBy("column", "value").agg(F.count("*").alias("c"))
    cut_probs = [i / buckets for i in range(1, buckets)]
    stats = vc.groupBy("column").agg(
        F.sum("c").alias("n"), F.array_sort(F.array_distinct(F.percentile_approx("value", cut_probs, accuracy))).alias("cuts")
    )
    # One row per column: a schema-bounded broadcast.
    bucketed = vc.join(F.broadcast(stats.select("column", "cuts")), "column").select(
        "column", "value", "c", F.size(F.filter("cuts", lambda x: x < F.col("value"))).alias("b")
    )
    totals = bucketed.groupBy("column", "b").agg(F.sum("c").alias("tot"))
    before = Window.partitionBy("column").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("boff", F.coalesce(F.sum("tot").over(before), F.lit(0)))
    targets = stats.select("column", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = F.col("p") * (F.col("n") - 1)
    targets = targets.where(F.col("n") > 0).select(
        "column", "p", "n", F.floor(pos).cast("long").alias("r0"),
        F.least(F.floor(pos).cast("long") + 1, F.col("n") - 1).alias("r1"), (pos - F.floor(pos)).alias("frac"),
    )
    ranks = targets.select("column", F.explode(F.array("r0", "r1")).alias("r")).distinct()
    # Buckets holding a wanted rank: at most columns x probs x 2 rows.
    needed = offsets.join(F.broadcast(ranks), "column").where((F.col("r") >= F.col("boff")) & (F.col("r") < F.col("boff") + F.col("tot")))
    needed_buckets = needed.select("column", "b", "boff").distinct()
    inside = bucketed.join(F.broadcast(needed_buckets), ["column", "b"])
    upto = Window.partitionBy("column", "b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("end", F.col("boff") + F.sum("c").over(upto)).withColumn("start", F.col("end") - F.col("c"))
    at = cum.join(F.broadcast(ranks), "column").where((F.col("r") >= F.col("start")) & (F.col("r") < F.col("end"))).select("column", "r", "value")
    v0 = at.select("column", F.col("r").alias("r0"), F.col("value").alias("v0"))
    v1 = at.select("column", F.col("r").alias("r1"), F.col("value").alias("v1"))
    out = targets.join(v0, ["column", "r0"]).join(v1, ["column", "r1"])
    q = F.when(F.col("frac") == 0, F.col("v0")).otherwise((1 - F.col("frac")) * F.col("v0") + F.col("frac") * F.col("v1"))
    return out.select("column", "p", "n", q.alias("q"))


def quantiles_dict(long: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list]:
    """{column: [q for each p]} with None for columns without values."""
    rows = exact_quantiles(long, probs).collect()
    got = {(r["column"], r["p"]): r["q"] for r in rows}
    return {c: [got.get((c, float(p))) for p in probs] for c in columns}
