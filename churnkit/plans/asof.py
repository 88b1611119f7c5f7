"""As-of lookups: the highest version that was published when something happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks among which the rows of one key and hour are dealt.
PARTS = 16


def latest_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, published: str, version: str) -> DataFrame:
    """``rows`` with ``version``: the highest of the same ``key`` in ``versions`` whose ``published`` is not after ``time``, else null.

    Versions and rows meet by key and hour and are read once in the order of time,
    so no pairs arise, however many versions or rows an hour has. Each hour starts
    from the highest version before it.
    """
    def hour(c: str) -> Column:
        return F.date_trunc("hour", c).alias("_hour")

    known = versions.select(key, hour(published), F.col(published).alias("_at"), version).where(F.col(published).isNotNull())
    asked = rows.select(key, hour(time)).distinct()
    newest = known.groupBy(key, "_hour").agg(F.max(version).alias(version))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = asked.withColumn(version, F.lit(None).cast(versions.schema[version].dataType)).unionByName(newest)
    hours = hours.groupBy(key, "_hour").agg(F.max(version).alias(version))  # one row per key and hour
    start = hours.select(key, "_hour", F.col("_hour").alias("_at"), F.max(version).over(before).alias(version)).where(F.col(version).isNotNull())

    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part")
    events = known.unionByName(start).join(asked, [key, "_hour"], "left_semi").select("*", parts)
    deal = F.pmod(F.xxhash64(*[c for c in rows.columns if rows.schema[c].dataType.simpleString() != "variant"]), F.lit(PARTS)).cast("int")
    both = rows.select(F.struct("*").alias("_row"), key, hour(time), F.col(time).alias("_at"), deal.alias("_part"))
    both = both.unionByName(events, allowMissingColumns=True)
    upto = Window.partitionBy(key, "_hour", "_part").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.select("_row", F.max(version).over(upto).alias(version)).where("_row IS NOT NULL").select("_row.*", version)
