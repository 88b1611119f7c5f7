"""Exact positions in a seeded hash order, without a single-task window.

A window ``row_number()`` over no key, or over a two-valued class, runs in
one or two tasks. These helpers do the same work in parallel:

1. Rows are first collapsed to distinct units with a count (copies of one
   customer collapse, so a key holding a third of all rows becomes one row).
2. Units are placed in 2**bits buckets by the top bits of their uniform
   60-bit hash. Bucket totals form a table bounded by the bucket count; its
   running offsets are broadcast back (a proven size bound).
3. Inside a bucket, a window ordered by (hash, tie-break) adds the offset.
4. ``expand_counts`` turns each unit back into one row per copy. A unit with
   more copies than one chunk is first cut into chunk descriptors that are
   spread round-robin, so a hot unit is expanded by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def exclusive_offsets(
    units: DataFrame,
    hash_col: str,
    tie_cols: Sequence[str],
    count_col: str,
    partition_cols: Sequence[str] = (),
    bits: int = 12,
    out: str = "start",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: copies of all units strictly before this one in
    (partition, hash, tie-break) order.

    ``counted`` names rows with the same totals, for units that cost more to
    compute a second time."""
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits).alias("_bucket")
    keyed = units.withColumn("_bucket", bucket)
    totals = (keyed if counted is None else counted.withColumn("_bucket", bucket)).groupBy(*partition_cols, "_bucket").agg(F.sum(count_col).alias("_btotal"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_cols, "_bucket", F.coalesce(F.sum("_btotal").over(before), F.lit(0)).alias("_boffset")
    )
    # At most (#partition values) * 2**bits rows: safe to broadcast.
    keys = [*partition_cols, "_bucket"]
    offsets = offsets.select(*[F.col(c).alias(f"_of_{i}") for i, c in enumerate(keys)], "_boffset")
    same = reduce(and_, [keyed[c].eqNullSafe(offsets[f"_of_{i}"]) for i, c in enumerate(keys)])  # keeps rows with a null class
    joined = keyed.join(F.broadcast(offsets), same).drop(*[f"_of_{i}" for i in range(len(keys))])
    inside = (
        Window.partitionBy(*partition_cols, "_bucket")
        .orderBy(hash_col, *tie_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("_boffset") + F.coalesce(F.sum(count_col).over(inside), F.lit(0))
    return joined.withColumn(out, start.cast("bigint")).drop("_bucket", "_boffset")


def expand_counts(
    units: DataFrame,
    count_col: str,
    start_col: str | None = None,
    pos_col: str = "position",
    chunk: int = 1 << 16,
    spread: int | None = None,
) -> DataFrame:
    """One output row per copy of each unit (``count_col`` copies).

    With ``start_col``, each copy also gets ``pos_col`` = start + i.
    Units of more than ``chunk`` copies are split into chunks first and the
    chunks are spread over ``spread`` partitions before expansion.
    """
    c = F.col(count_col)
    start = F.col(start_col) if start_col else F.lit(0).cast("bigint")
    small = units.where(c <= chunk).withColumn("_cstart", start).withColumn("_clen", c)
    n_chunks = F.ceil(c / F.lit(chunk)).cast("bigint")
    big = (
        units.where(c > chunk)
        .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)))
        .withColumn("_cstart", start + F.col("_k") * chunk)
        .withColumn("_clen", F.least(F.lit(chunk).cast("bigint"), c - F.col("_k") * chunk))
        .drop("_k")
    )
    if spread is None:
        spread = units.sparkSession.sparkContext.defaultParallelism
    big = big.repartition(max(1, spread))
    pieces = small.unionByName(big)
    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("_clen") - 1)
    exploded = pieces.withColumn("_i", F.explode(offsets))
    if start_col:
        exploded = exploded.withColumn(pos_col, F.col("_cstart") + F.col("_i"))
    return exploded.drop("_cstart", "_clen", "_i")


def overlap(lo: Column, hi: Column, start: Column, count: Column) -> Column:
    """Number of positions of [start, start + count) inside [lo, hi)."""
    a = F.greatest(lo, start)
    b = F.least(hi, start + count)
    return F.greatest(b - a, F.lit(0)).cast("bigint")
