"""Profiling: counts, completeness, distributions, summaries, correlations.

Each summary is one wide aggregate over the table (partial aggregation on
every partition, one small final merge), then reshaped into one row per
column. Per-value work (value counts, histograms) is a grouped aggregate on
(column, value), which shuffles only the distinct pairs.
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.columns import bin_edges, bin_of, col, is_missing, is_numeric, numeric_columns, pearson, present, simple_type, string_columns
from churnkit.plans.quantiles import exact_quantiles
from churnkit.spec import ECOM, TELCO, read_table

QUARTILES = (0.25, 0.5, 0.75)


def _stack(df_one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode an array of per-column structs from a one-row aggregate."""
    return df_one_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def long_values(df: DataFrame, columns: list[str], as_text: bool = True) -> DataFrame:
    """(column, value) pairs of non-missing values, one per cell."""
    cells = [
        F.struct(F.lit(c).alias("column"), (present(df, c).cast("string") if as_text else present(df, c).cast("double")).alias("value"))
        for c in columns
    ]
    return df.select(F.explode(F.array(*cells)).alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull())


# ---------------------------------------------------------------- table shape


def table_info(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    aggs = [F.count("*").alias("_n")] + [F.count_if(~is_missing(df, f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"), F.lit(i).alias("position"), F.lit(simple_type(f.dataType)).alias("spark_type"),
            F.col(f"_c{i}").alias("non_null"), F.col("_n").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _stack(one, structs)


def key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    k = col(key)
    return df.agg(
        F.count("*").alias("n_rows"), F.count_distinct(k).alias("n_distinct"), F.count_if(k.isNull()).alias("n_null")
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_distinct", "n_null",
        (F.col("n_distinct") == F.col("n_rows")).alias("unique"),
    )


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, n, rank): most frequent first, ties by value."""
    if columns is None:
        columns = string_columns(df)
    counts = long_values(df, columns).groupBy("column", "value").agg(F.count("*").alias("n"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), "value")
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_distribution(df: DataFrame, label: str = "Churn") -> DataFrame:
    counts = df.groupBy(col(label)).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col(label), "n", F.bround(F.col("n") * 100.0 / total, 2).alias("pct"))


def missing_values(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    one = df.agg(F.count("*").alias("_n"), *[F.count_if(is_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("n_miss"), F.col("_n").alias("_rows")) for i, f in enumerate(fields)]
    stacked = _stack(one, structs).where("n_miss > 0")
    w = Window.orderBy(F.desc("n_miss"), "column")
    return stacked.select(
        "column", "n_miss", F.bround(F.col("n_miss") * 100.0 / F.col("_rows"), 2).alias("ratio"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def null_patterns(df: DataFrame) -> DataFrame:
    names = [f.name for f in df.schema.fields]
    flags = [F.when(is_missing(df, c), F.lit(c)) for c in names]
    pattern = F.concat_ws(",", *flags)
    n_missing = sum((F.when(is_missing(df, c), 1).otherwise(0) for c in names), F.lit(0))
    return df.groupBy(pattern.alias("pattern"), n_missing.cast("int").alias("n_missing_columns")).agg(F.count("*").alias("n"))


# ---------------------------------------------------------------- summaries


_KEY_SEP = "\u001f"


def quartiles(df: DataFrame, columns: list[str], group: str | None = None) -> DataFrame:
    """(column[, group], q25, q50, q75): exact interpolated quartiles of the
    present values, from the distributed quantile plan (no single buffer)."""
    key = (lambda c: F.concat(col(group).cast("string"), F.lit(_KEY_SEP), F.lit(c))) if group else (lambda c: F.lit(c))
    source = df.where(col(group).isNotNull()) if group else df
    cells = [F.struct(key(c).alias("column"), present(df, c).cast("double").alias("value")) for c in columns]
    long = source.select(F.explode(F.array(*cells)).alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull())
    q = exact_quantiles(long, list(QUARTILES))
    wide = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in zip(QUARTILES, ("q25", "q50", "q75"))])
    if not group:
        return wide
    parts = F.split(F.col("column"), _KEY_SEP, 2)
    gtype = df.schema[group].dataType.simpleString()
    return wide.select(parts[1].alias("column"), parts[0].cast(gtype).alias(group), "q25", "q50", "q75")


def _numeric_summary(df: DataFrame, c: str) -> list[Column]:
    v = present(df, c).cast("double")
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")]


_SUMMARY = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    if columns is None:
        columns = numeric_columns(df)
    structs = [F.struct(F.lit(c).alias("column"), *_numeric_summary(df, c)) for c in columns]
    base = df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")
    return base.join(quartiles(df, columns), "column", "left").select("column", *_SUMMARY)


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    if columns is None:
        columns = string_columns(df)
    base = _stack(
        df.agg(*[F.count(col(c)).alias(f"_c{i}") for i, c in enumerate(columns)], *[F.count_distinct(col(c)).alias(f"_u{i}") for i, c in enumerate(columns)]),
        [F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("count"), F.col(f"_u{i}").alias("unique")) for i, c in enumerate(columns)],
    )
    counts = long_values(df, columns).groupBy("column", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("column").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))
    tops = best.select("column", F.col("b.value").alias("top"), (-F.col("b.neg")).alias("freq"))
    return base.join(tops, "column", "left").select("column", "count", "unique", "top", "freq")


def correlations_with(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """(column, n_pairs, r) of each column with ``target``."""
    y = present(df, target).cast("double")
    structs = []
    for c in columns:
        x = present(df, c).cast("double")
        structs.append(F.struct(F.lit(c).alias("column"), F.count_if(x.isNotNull() & y.isNotNull()).alias("n_pairs"), pearson(x, y).alias("r")))
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def corr_to_target(df: DataFrame, target: str = "Churn", exclude: tuple = ("CustomerID",), min_rows: int = 10) -> DataFrame:
    """Pearson r of each numeric column with the label; empty at 10 rows or fewer."""
    columns = numeric_columns(df, exclude + (target,))
    out = correlations_with(df, target, columns)
    enough = df.limit(min_rows + 1).count() > min_rows
    return out if enough else out.limit(0)


def _pair_moments(columns: list[str]):
    """Per-partition pairwise moments: k*k small rows per partition.

    For every ordered pair (a, b), over rows where both are present: count,
    sums of a, a^2 and a*b, and the min and max of a. Arrays are row-major
    k x k, vectorised with NumPy inside the task.
    """
    import numpy as np

    k = len(columns)

    def run(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        mn = np.full((k, k), np.inf); mx = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sa += xz.T @ mf
            saa += (xz * xz).T @ mf
            sab += xz.T @ xz
            for j in range(k):
                rows = m[:, j : j + 1] & m
                mn[:, j] = np.minimum(mn[:, j], np.where(rows, x, np.inf).min(axis=0, initial=np.inf))
                mx[:, j] = np.maximum(mx[:, j], np.where(rows, x, -np.inf).max(axis=0, initial=-np.inf))
        yield pd.DataFrame({"pos": np.arange(k * k), "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(), "sab": sab.ravel(),
                            "mn": mn.ravel(), "mx": mx.ravel()})

    return run


def corr_matrix(df: DataFrame, exclude: tuple = ("CustomerID",)) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, pairwise complete.

    A first aggregate finds the column means, so that moments are taken around
    them and large values lose no digits. Then each task reduces its rows to
    k x k moment matrices with NumPy, and a grouped sum over the k*k cells (a few
    kilobytes per task) combines them. A side that is constant over the complete pairs gives NULL.
    """
    columns = numeric_columns(df, exclude)
    k = len(columns)
    names = [f"c{i}" for i in range(k)]
    clean = df.select(*[present(df, c).cast("double").alias(n) for n, c in zip(names, columns)])
    means = clean.agg(F.count("*"), *[F.avg(n).alias(n) for n in names]).first()
    centres = {n: means[n] for n in names if means[n] is not None and math.isfinite(means[n])}
    clean = clean.select(*[(F.col(n) - F.lit(centres.get(n, 0.0))).alias(n) for n in names])
    parts = clean.mapInPandas(_pair_moments(names), "pos long, n double, sa double, saa double, sab double, mn double, mx double")
    cells = parts.groupBy("pos").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("saa").alias("saa"), F.sum("sab").alias("sab"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"),
    )
    # Cell (i, j) holds a = column i over rows where j is present; its mirror
    # (j, i) holds the other side of the same pairs.
    mirror = cells.select(
        ((F.col("pos") % k) * k + F.floor(F.col("pos") / k)).cast("long").alias("pos"),
        F.col("sa").alias("sb"), F.col("saa").alias("sbb"), F.col("mn").alias("mnb"), F.col("mx").alias("mxb"),
    )
    joined = cells.join(mirror, "pos")
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    constant = (F.col("mn") == F.col("mx")) | (F.col("mnb") == F.col("mxb"))
    r = F.when((n >= 2) & ~constant, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    names_df = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "i long, name string")
    out = joined.select((F.floor(F.col("pos") / k)).cast("long").alias("i"), (F.col("pos") % k).cast("long").alias("j"),
                        F.when(F.floor(F.col("pos") / k) == F.col("pos") % k, F.when(r.isNotNull(), F.lit(1.0))).otherwise(r).alias("r"))
    a = F.broadcast(names_df.select(F.col("i"), F.col("name").alias("a")))
    b = F.broadcast(names_df.select(F.col("i").alias("j"), F.col("name").alias("b")))
    return out.join(a, "i").join(b, "j").select("a", "b", "r")


def select_correlated(df: DataFrame, target: str = "Churn", threshold: float = 0.05, exclude: tuple = ("CustomerID",)) -> DataFrame:
    columns = numeric_columns(df, exclude + (target,))
    rs = correlations_with(df, target, columns).select("column", "r")
    label_row = df.sparkSession.createDataFrame([(target, 1.0)], "column string, r double")
    return rs.where(F.abs("r") > threshold).unionByName(label_row)


def numeric_but_categorical(df: DataFrame, max_distinct: int = 10) -> DataFrame:
    columns = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    one = df.agg(*[F.count_distinct(present(df, c)).alias(f"_d{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(columns)]
    return _stack(one, structs).where(F.col("n_distinct") < max_distinct)


def column_distributions(df: DataFrame, n_lower: int = 1, n_upper: int = 1000, bins: int = 10) -> DataFrame:
    """Value counts of text columns and histograms of numeric columns of
    moderate cardinality (n_lower < distinct < n_upper)."""
    fields = df.schema.fields
    one = df.agg(
        *[F.count_distinct(present(df, f.name)).alias(f"_d{i}") for i, f in enumerate(fields)],
        *[F.min(present(df, f.name).cast("double")).alias(f"_lo{i}") for i, f in enumerate(fields) if is_numeric(f.dataType)],
        *[F.max(present(df, f.name).cast("double")).alias(f"_hi{i}") for i, f in enumerate(fields) if is_numeric(f.dataType)],
    ).first()
    chosen = [(i, f) for i, f in enumerate(fields) if n_lower < one[f"_d{i}"] < n_upper]
    texts = [f.name for i, f in chosen if not is_numeric(f.dataType)]
    nums = [(f.name, one[f"_lo{i}"], one[f"_hi{i}"]) for i, f in chosen if is_numeric(f.dataType)]
    spark = df.sparkSession
    parts = []
    if texts:
        vc = long_values(df, texts).groupBy("column", "value").agg(F.count("*").alias("n"))
        parts.append(vc.select("column", F.col("value").alias("item"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n"))
    if nums:
        ranges = spark.createDataFrame([(c, lo, hi) for c, lo, hi in nums], "column string, _min double, _max double")
        cells = long_values(df, [c for c, _, _ in nums], as_text=False)
        binned = cells.join(F.broadcast(ranges), "column").select(
            "column", bin_of(F.col("value"), F.col("_min"), F.col("_max"), bins).alias("bin")
        ).groupBy("column", "bin").agg(F.count("*").alias("n"))
        grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        lo, hi = bin_edges(F.col("_min"), F.col("_max"), F.col("bin"), bins)
        hist = grid.join(binned, ["column", "bin"], "left").select(
            "column", F.col("bin").cast("string").alias("item"), lo.alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
        )
        parts.append(hist)
    if not parts:
        return spark.createDataFrame([], "column string, item string, lo double, hi double, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram_by_class(df: DataFrame, column: str = "Tenure", label: str = "Churn", bins: int = 30) -> DataFrame:
    """Equal-width bins per class: shared edges, and each class's own edges."""
    v = present(df, column).cast("double")
    data = df.select(col(label).alias("_y"), v.alias("_v")).where("_y IS NOT NULL AND _v IS NOT NULL")
    per_class = data.groupBy("_y").agg(F.min("_v").alias("own_min"), F.max("_v").alias("own_max"))
    overall = Window.partitionBy()
    ranges = per_class.select(
        "_y", "own_min", "own_max", F.min("own_min").over(overall).alias("all_min"), F.max("own_max").over(overall).alias("all_max")
    )
    views = []
    for view, lo_c, hi_c in (("shared", "all_min", "all_max"), ("own", "own_min", "own_max")):
        r = ranges.select(
            "_y", F.lit(view).alias("view"),
            F.when(F.col(lo_c) == F.col(hi_c), F.col(lo_c) - 0.5).otherwise(F.col(lo_c)).alias("_lo"),
            F.when(F.col(lo_c) == F.col(hi_c), F.col(hi_c) + 0.5).otherwise(F.col(hi_c)).alias("_hi"),
        )
        views.append(r)
    ranges_all = views[0].unionByName(views[1])
    # Two rows per class: a size bound of 2 * (number of label values).
    binned = data.join(F.broadcast(ranges_all), "_y").select(
        "view", "_y", bin_of(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    ).groupBy("view", "_y", "bin").agg(F.count("*").alias("n"))
    grid = ranges_all.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    lo, hi = bin_edges(F.col("_lo"), F.col("_hi"), F.col("bin"), bins)
    return grid.join(binned, ["view", "_y", "bin"], "left").select(
        "view", F.col("_y").alias(label), F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def density_by_class(df: DataFrame, column: str = "Tenure", label: str = "Churn", points: int = 200) -> DataFrame:
    """Gaussian kernel density per class on a shared grid of ``points``.

    Values are first collapsed to (class, value, count), so the kernel sum
    runs over distinct values, each weighted by its count; the fixed-size
    grid is evaluated per value with an array expression and summed with a
    partial aggregate per (class, point).
    """
    v = present(df, column).cast("double")
    data = df.select(col(label).alias("_y"), v.alias("_v")).where("_y IS NOT NULL AND _v IS NOT NULL")
    stats = data.groupBy("_y").agg(F.count("*").alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    overall = Window.partitionBy()
    stats = stats.select(
        "_y", "_n", "_s", F.min("_lo").over(overall).alias("_gmin"), F.max("_hi").over(overall).alias("_gmax"),
        (F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h"),
    )
    step = (F.col("_gmax") - F.col("_gmin")) / F.lit(float(points - 1))
    counts = data.groupBy("_y", "_v").agg(F.count("*").alias("_w"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    contrib = counts.join(F.broadcast(stats), "_y").select(
        "_y",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda j: F.col("_w") * F.exp(-0.5 * F.pow((F.col("_gmin") + j * step - F.col("_v")) / F.col("_h"), 2)),
            )
        ).alias("point", "_c"),
    ).groupBy("_y", "point").agg(F.sum("_c").alias("_sum"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    usable = (F.col("_n") >= 2) & (F.col("_s") > 0)
    return grid.join(contrib, ["_y", "point"], "left").select(
        F.col("_y").alias(label), F.col("point").cast("int").alias("point"),
        (F.col("_gmin") + F.col("point") * step).alias("x"),
        F.when(usable, F.col("_h")).alias("bandwidth"),
        F.when(usable, F.col("_sum") / norm).alias("density"),
    )


def describe_by_class(df: DataFrame, label: str = "Churn", threshold: float = 0.05, exclude: tuple = ("CustomerID",)) -> DataFrame:
    chosen = [r["column"] for r in select_correlated(df, label, threshold, exclude).collect()]
    chosen = [c for c in numeric_columns(df, exclude) if c in chosen]
    structs = [F.struct(F.lit(c).alias("column"), *_numeric_summary(df, c)) for c in chosen]
    grouped = df.where(col(label).isNotNull()).groupBy(col(label)).agg(F.array(*structs).alias("a"))
    base = grouped.select(col(label), F.explode("a").alias("s")).select(col(label), "s.*")
    return base.join(quartiles(df, chosen, label), ["column", label], "left").select(col(label), "column", *_SUMMARY)


# ---------------------------------------------------------------- full profiles


def _value_counts_all(df: DataFrame) -> DataFrame:
    """(column, value, n) over every column, values as text."""
    return long_values(df, df.columns).groupBy("column", "value").agg(F.count("*").alias("n"))


def _top_values(vc: DataFrame, k: int, buckets: int = 64) -> DataFrame:
    """(column, value, n, rank): the k most frequent present values per column.

    Two stages, so no task sorts every distinct value of a column: the top k
    inside each hash bucket of values, then the top k of those per column
    (at most buckets * k rows per column).
    """
    order = [F.desc("n"), F.col("value")]
    local = Window.partitionBy("column", "_b").orderBy(*order)
    firsts = vc.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets))).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    w = Window.partitionBy("column").orderBy(*order)
    return firsts.drop("_b", "_r").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _distinct_counts(vc: DataFrame) -> DataFrame:
    """(column, n_distinct) from the value counts, without a distinct aggregate
    per column (text of a value is one-to-one with the value)."""
    return vc.groupBy("column").agg(F.count("*").alias("n_distinct"))


def _column_stats(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    structs = []
    for f in fields:
        c = f.name
        if is_numeric(f.dataType):
            v = present(df, c).cast("double")
            nums = [F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")]
        else:
            nums = [F.lit(None).cast("double").alias(x) for x in ("mean", "std", "min", "max")]
        structs.append(
            F.struct(
                F.lit(c).alias("column"), F.lit(simple_type(f.dataType)).alias("spark_type"), F.count("*").alias("n"),
                F.count_if(is_missing(df, c)).alias("n_null"), *nums,
            )
        )
    stats = df.agg(F.array(*structs).alias("a")).select(F.posexplode("a").alias("position", "s")).select("position", "s.*")
    return stats.join(quartiles(df, numeric_columns(df)), "column", "left")


def profile(df: DataFrame, k: int = 5) -> DataFrame:
    """Exact per-column profile with the k most frequent values as text."""
    vc = _value_counts_all(df)
    stats = _column_stats(df).join(_distinct_counts(vc), "column", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    tops = _top_values(vc, k).groupBy("column").agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("t"))
    tops = tops.select("column", F.transform("t", lambda x: x["value"]).alias("frequent"))
    return stats.join(tops, "column", "left").select(
        "column", "n", "n_null", "spark_type", "n_distinct", "mean", "std", "min", "max", "q25", "q50", "q75",
        F.coalesce("frequent", F.array().cast("array<string>")).alias("frequent"),
    )


def explore(df: DataFrame, label: str = "Churn") -> DataFrame:
    """One row per column: type, completeness, cardinality, numeric summary,
    top value and correlation with the label."""
    vc = _value_counts_all(df)
    stats = _column_stats(df).join(_distinct_counts(vc), "column", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    tops = _top_values(vc, 1).select("column", F.col("value").alias("top"), F.col("n").alias("top_freq"))
    nums = numeric_columns(df)
    corr = correlations_with(df, label, nums).select("column", F.col("r").alias("corr_churn")) if label in df.columns else None
    out = stats.join(tops, "column", "left")
    if corr is not None:
        out = out.join(corr, "column", "left")
    else:
        out = out.withColumn("corr_churn", F.lit(None).cast("double"))
    return out.select(
        "column", "spark_type", F.col("n").alias("n_rows"), (F.col("n") - F.col("n_null")).alias("n_non_null"),
        F.bround((F.col("n_null") * 100.0) / F.col("n"), 2).alias("missing_pct"), "n_distinct",
        "mean", "std", "min", "q25", "q50", "q75", "max", "top", "top_freq", "corr_churn",
    )


def approx_profile(records: DataFrame, schema: T.StructType, accuracy: int = 1000) -> DataFrame:
    """Sketch profile of typed records: exact counts, distinct counts (standard error 0.8 %)
    and approximate quartiles (rank error about n / accuracy)."""
    structs = []
    for f in schema.fields:
        c = col(f.name)
        if is_numeric(f.dataType):
            q = F.percentile_approx(c.cast("double"), list(QUARTILES), accuracy)
            qs = [q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")]
        else:
            qs = [F.lit(None).cast("double").alias(x) for x in ("q25", "q50", "q75")]
        structs.append(
            F.struct(F.lit(f.name).alias("field"), F.count("*").alias("n"), F.count_if(c.isNull()).alias("n_null"),
                     F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), F.lit(14))), F.lit(0)).alias("approx_distinct"), *qs)
        )
    return records.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


# ---------------------------------------------------------------- jobs


def _ecom(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ECOM.table)


def table_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and completeness of every e-commerce column."""
    return table_info(_ecom(spark, root))


def key_uniqueness_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct ids for both customer tables."""
    a = key_uniqueness(read_table(spark, root, ECOM.table, [ECOM.key]), ECOM.table, ECOM.key)
    b = key_uniqueness(read_table(spark, root, TELCO.table, [TELCO.key]), TELCO.table, TELCO.key)
    return a.unionByName(b)


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and rank of every category value of the e-commerce table."""
    return value_counts(_ecom(spark, root))


def class_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers and share per churn label."""
    return class_distribution(read_table(spark, root, ECOM.table, ["Churn"]))


def missing_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share of each column that has gaps, largest first."""
    return missing_values(_ecom(spark, root))


def null_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per combination of missing columns."""
    return null_patterns(_ecom(spark, root))


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, moments, range and quartiles of every numeric column."""
    return describe_numeric(_ecom(spark, root))


def describe_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct values and most frequent value of every text column."""
    return describe_categorical(_ecom(spark, root))


def describe_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summaries per churn label for the columns that correlate with churn."""
    return describe_by_class(_ecom(spark, root))


def corr_to_target_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each numeric feature with churn."""
    return corr_to_target(_ecom(spark, root))


def corr_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return corr_matrix(_ecom(spark, root))


def select_correlated_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose correlation with churn exceeds 0.05 in absolute value."""
    return select_correlated(_ecom(spark, root))


def numeric_but_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns with fewer than 10 distinct values."""
    return numeric_but_categorical(_ecom(spark, root))


def column_distributions_job(spark: SparkSession, root: str) -> DataFrame:
    """Value counts or 10-bin histograms of every column of moderate cardinality."""
    return column_distributions(_ecom(spark, root))


def histogram_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Thirty tenure bins per churn label, on shared and on per-class edges."""
    return histogram_by_class(read_table(spark, root, ECOM.table, ["Churn", "Tenure"]))


def density_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of tenure per churn label on a 200-point grid."""
    return density_by_class(read_table(spark, root, ECOM.table, ["Churn", "Tenure"]))


def profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-column profile of the e-commerce table."""
    return profile(_ecom(spark, root))


def explore_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """One-row-per-column exploratory profile with correlation to churn."""
    return explore(_ecom(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ECOM_COLUMNS = [f.name for f in ECOM.schema.fields]
_ECOM_DOUBLES = [f.name for f in ECOM.schema.fields if isinstance(f.dataType, T.DoubleType)]
_ECOM_NUMERIC = [f.name for f in ECOM.schema.fields if is_numeric(f.dataType)]
_ECOM_STRINGS = [f.name for f in ECOM.schema.fields if isinstance(f.dataType, T.StringType)]


def _present_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in _ECOM_DOUBLES else c


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _ECOM_DOUBLES else f"({c} IS NULL)"


TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i}::INTEGER AS position, "
    f"'{'string' if c in _ECOM_STRINGS else ('double' if c in _ECOM_DOUBLES else 'bigint')}' AS spark_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS non_null, count(*) AS n_rows FROM ecom_customers"
    for i, c in enumerate(_ECOM_COLUMNS)
)

KEY_UNIQUENESS_SQL = """
SELECT 'ecom_customers' AS table_name, 'CustomerID' AS key_column, count(*) AS n_rows,
       count(DISTINCT CustomerID) AS n_distinct, count(*) FILTER (WHERE CustomerID IS NULL) AS n_null,
       count(DISTINCT CustomerID) = count(*) AS "unique"
FROM ecom_customers
UNION ALL
SELECT 'telco_customers', 'customerID', count(*), count(DISTINCT customerID),
       count(*) FILTER (WHERE customerID IS NULL), count(DISTINCT customerID) = count(*)
FROM telco_customers
"""

_LONG_STRINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM ecom_customers WHERE {c} IS NOT NULL" for c in _ECOM_STRINGS
)

VALUE_COUNTS_SQL = f"""
WITH v AS ({_LONG_STRINGS_SQL}),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL)
SELECT "column", value, n, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value))::INTEGER AS rank FROM c
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Churn, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ecom_customers GROUP BY Churn
"""

MISSING_VALUES_SQL = "WITH m AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(c)}) AS n_miss, count(*) AS n FROM ecom_customers"
    for c in _ECOM_COLUMNS
) + """)
SELECT "column", n_miss, round_even(100.0 * n_miss / n, 2) AS ratio,
       (row_number() OVER (ORDER BY n_miss DESC, "column"))::INTEGER AS rank
FROM m WHERE n_miss > 0
"""

NULL_PATTERNS_SQL = "WITH p AS (SELECT concat_ws(',', " + ", ".join(
    f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in _ECOM_COLUMNS
) + ") AS pattern, (" + " + ".join(f"(CASE WHEN {_missing_sql(c)} THEN 1 ELSE 0 END)" for c in _ECOM_COLUMNS) + """)::INTEGER AS k
FROM ecom_customers)
SELECT pattern, k AS n_missing_columns, count(*) AS n FROM p GROUP BY ALL
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({_present_sql(c)}) AS count, avg({_present_sql(c)}) AS mean, "
    f"stddev_samp({_present_sql(c)}) AS std, min({_present_sql(c)})::DOUBLE AS min, "
    f"quantile_cont({_present_sql(c)}, 0.25)::DOUBLE AS q25, quantile_cont({_present_sql(c)}, 0.5)::DOUBLE AS q50, "
    f"quantile_cont({_present_sql(c)}, 0.75)::DOUBLE AS q75, max({_present_sql(c)})::DOUBLE AS max FROM ecom_customers"
    for c in _ECOM_NUMERIC
)

DESCRIBE_CATEGORICAL_SQL = f"""
WITH v AS ({_LONG_STRINGS_SQL}),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT "column", arg_min(value, (-n, value)) AS top, max(n) AS freq, sum(n)::BIGINT AS count, count(*) AS "unique"
      FROM c GROUP BY "column")
SELECT "column", count, "unique", top, freq FROM t
"""

_CORR_COLUMNS = [c for c in _ECOM_NUMERIC if c not in ("CustomerID", "Churn")]

CORR_TO_TARGET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_present_sql(c)} IS NOT NULL AND Churn IS NOT NULL) AS n_pairs, "
    f"corr({_present_sql(c)}, Churn) AS r FROM ecom_customers HAVING (SELECT count(*) FROM ecom_customers) > 10"
    for c in _CORR_COLUMNS
)

CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, " + ("CASE WHEN corr({x}, {y}) IS NULL OR isnan(corr({x}, {y})) THEN NULL ELSE 1.0 END" if a == b else "corr({x}, {y})").format(x=_present_sql(a), y=_present_sql(b)) + " AS r FROM ecom_customers"
    for a in _ECOM_NUMERIC if a != "CustomerID" for b in _ECOM_NUMERIC if b != "CustomerID"
)

SELECT_CORRELATED_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", corr({_present_sql(c)}, Churn) AS r FROM ecom_customers" for c in _CORR_COLUMNS
) + ") WHERE abs(r) > 0.05 UNION ALL SELECT 'Churn', 1.0"

NUMERIC_BUT_CATEGORICAL_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {_present_sql(c)}) AS n_distinct FROM ecom_customers" for c in _ECOM_NUMERIC
) + ") WHERE n_distinct < 10"

HISTOGRAM_BY_CLASS_SQL = """
WITH d AS (SELECT Churn AS y, Tenure AS v FROM ecom_customers WHERE Churn IS NOT NULL AND Tenure IS NOT NULL AND NOT isnan(Tenure)),
c AS (SELECT y, min(v) AS own_min, max(v) AS own_max FROM d GROUP BY y),
r0 AS (SELECT y, 'shared' AS view, (SELECT min(v) FROM d) AS lo, (SELECT max(v) FROM d) AS hi FROM c
       UNION ALL SELECT y, 'own', own_min, own_max FROM c),
r AS (SELECT y, view, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
g AS (SELECT r.*, unnest(range(0, 30))::INTEGER AS bin FROM r),
e AS (SELECT view, y, bin, lo + bin * ((hi - lo) / 30.0) AS lo, lo + (bin + 1) * ((hi - lo) / 30.0) AS hi FROM g)
SELECT e.view, e.y AS Churn, e.bin, e.lo, e.hi, count(d.v) AS n
FROM e LEFT JOIN d ON e.y = d.y AND (d.v >= e.lo OR e.bin = 0) AND (d.v < e.hi OR e.bin = 29)
GROUP BY ALL
"""

DENSITY_BY_CLASS_SQL = """
WITH d AS (SELECT Churn AS y, Tenure AS v FROM ecom_customers WHERE Churn IS NOT NULL AND Tenure IS NOT NULL AND NOT isnan(Tenure)),
s AS (SELECT y, count(*) AS n, stddev_samp(v) AS sd, stddev_samp(v) * pow(count(*), -0.2) AS h FROM d GROUP BY y),
m AS (SELECT min(v) AS lo, max(v) AS hi FROM d),
g AS (SELECT s.*, p::INTEGER AS point, m.lo + p * (m.hi - m.lo) / 199.0 AS x FROM s, m, range(0, 200) t(p))
SELECT g.y AS Churn, g.point, g.x,
       CASE WHEN g.n >= 2 AND g.sd > 0 THEN g.h END AS bandwidth,
       CASE WHEN g.n >= 2 AND g.sd > 0 THEN
         (SELECT sum(exp(-0.5 * pow((g.x - d.v) / g.h, 2))) FROM d WHERE d.y = g.y) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g
"""


def _column_distributions_sql() -> str:
    strings = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", {c} AS item, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, count(*) AS n FROM ecom_customers "
        f"WHERE {c} IS NOT NULL AND (SELECT count(DISTINCT {c}) FROM ecom_customers) > 1 "
        f"AND (SELECT count(DISTINCT {c}) FROM ecom_customers) < 1000 GROUP BY {c}"
        for c in _ECOM_STRINGS
    )
    nums = []
    for c in _ECOM_NUMERIC:
        v = f"{_present_sql(c)}::DOUBLE"
        nums.append(
            f"SELECT '{c}' AS \"column\", b::VARCHAR AS item, lo + b * ((hi - lo) / 10.0) AS lo, lo + (b + 1) * ((hi - lo) / 10.0) AS hi, "
            f"(SELECT count(*) FROM ecom_customers WHERE {v} IS NOT NULL AND ({v} >= r.lo + b * ((r.hi - r.lo) / 10.0) OR b = 0) AND ({v} < r.lo + (b + 1) * ((r.hi - r.lo) / 10.0) OR b = 9)) AS n "
            f"FROM (SELECT min({v}) AS lo, max({v}) AS hi, count(DISTINCT {v}) AS d FROM ecom_customers) r, range(0, 10) g(b) "
            f"WHERE r.d > 1 AND r.d < 1000"
        )
    return strings + "\nUNION ALL\n" + "\nUNION ALL\n".join(nums)


COLUMN_DISTRIBUTIONS_SQL = _column_distributions_sql()


def _describe_by_class_sql() -> str:
    parts = []
    for c in [x for x in _ECOM_NUMERIC if x != "CustomerID"]:
        v = f"{_present_sql(c)}::DOUBLE"
        chosen = "true" if c == "Churn" else f"(SELECT abs(corr({_present_sql(c)}, Churn)) FROM ecom_customers) > 0.05"
        parts.append(
            f"SELECT Churn, '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max "
            f"FROM ecom_customers WHERE Churn IS NOT NULL AND {chosen} GROUP BY Churn"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_BY_CLASS_SQL = _describe_by_class_sql()


def _full_profile_parts() -> list[str]:
    """Per column: stats, distinct count and value-count list as DuckDB SQL."""
    parts = []
    for c in _ECOM_COLUMNS:
        typ = "string" if c in _ECOM_STRINGS else ("double" if c in _ECOM_DOUBLES else "bigint")
        v = _present_sql(c)
        if c in _ECOM_STRINGS:
            nums = "NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS corr_churn"
        else:
            d = f"{v}::DOUBLE"
            nums = (
                f"avg({d}) AS mean, stddev_samp({d}) AS std, min({d}) AS min, max({d}) AS max, quantile_cont({d}, 0.25) AS q25, "
                f"quantile_cont({d}, 0.5) AS q50, quantile_cont({d}, 0.75) AS q75, "
                f"CASE WHEN min(CASE WHEN Churn IS NOT NULL THEN {d} END) = max(CASE WHEN Churn IS NOT NULL THEN {d} END) "
                f"OR min(CASE WHEN {d} IS NOT NULL THEN Churn END) = max(CASE WHEN {d} IS NOT NULL THEN Churn END) THEN NULL "
                f"ELSE greatest(least(corr({d}, Churn), 1.0), -1.0) END AS corr_churn"
            )
        parts.append(
            f"SELECT '{c}' AS \"column\", {_ECOM_COLUMNS.index(c)} AS position, '{typ}' AS spark_type, count(*) AS n, "
            f"count(*) FILTER (WHERE {_missing_sql(c)}) AS n_null, count(DISTINCT {v}) AS n_distinct, {nums}, "
            f"(SELECT list({{'txt': txt, 'k': k}} ORDER BY k DESC, txt) FROM (SELECT {v}::VARCHAR AS txt, count(*) AS k FROM ecom_customers "
            f"WHERE {v} IS NOT NULL GROUP BY 1)) AS freq FROM ecom_customers"
        )
    return parts


_FULL_PROFILE_SQL = "WITH s AS (" + "\nUNION ALL\n".join(_full_profile_parts()) + ")\n"

PROFILE_SQL = _FULL_PROFILE_SQL + """
SELECT "column", n, n_null, spark_type, n_distinct, mean, std, min, max, q25, q50, q75,
       coalesce(list_transform(freq[1:5], lambda x: x.txt), []) AS frequent FROM s
"""

EXPLORE_CUSTOMERS_SQL = _FULL_PROFILE_SQL + """
SELECT "column", spark_type, n AS n_rows, n - n_null AS n_non_null, round_even(100.0 * n_null / n, 2) AS missing_pct, n_distinct,
       mean, std, min, q25, q50, q75, max, freq[1].txt AS top, freq[1].k AS top_freq, corr_churn
FROM s
"""
