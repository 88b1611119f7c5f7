"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (missing is null or NaN)."""
    dtype = df.schema[name].dataType
    c = col(name)
    return F.nanvl(c, F.lit(None).cast(dtype)) if is_floating(dtype) else c


def is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every floating column with NaN replaced by NULL, order and names kept."""
    return df.select(*[present(df, f.name).alias(f.name) for f in df.schema.fields])


def numeric_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def simple_type(dtype: T.DataType) -> str:
    """Spark's simple type name: bigint, double, string, int, ..."""
    return dtype.simpleString()


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """Integer value of the first 15 hex digits of MD5('<seed>:<key>').

    A 60-bit, uniformly spread, partitioning-independent order key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers plainly, doubles with at least one decimal."""
    return c.cast("string")


def half_even(c: Column, digits: int = 2) -> Column:
    return F.bround(c, digits)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half-even; NULL on an empty whole."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL if either is constant.

    ``regr_*`` aggregates already skip pairs with a null side, and dividing
    with ``try_divide`` turns a zero variance into NULL instead of an error.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # A side that is constant over the complete pairs has no correlation; test
    # it exactly, since the running sums may leave rounding noise.
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    # Clamp rounding noise so that r(a, a) is exactly 1.
    return F.when(~constant, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def bin_edges(lo: Column, hi: Column, b: Column, bins: int) -> tuple[Column, Column]:
    """Lower and upper edge of equal-width bin ``b`` of [lo, hi]."""
    width = (hi - lo) / F.lit(float(bins))
    return lo + b * width, lo + (b + 1) * width


def bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The bin of v in [lo, hi] by the edges of ``bin_edges``; the maximum lands in the last bin.

    Division can round a value on an edge into the neighbouring bin, so the edges decide.
    """
    near = F.floor((v - lo) / ((hi - lo) / F.lit(float(bins))))
    low, high = bin_edges(lo, hi, near, bins)
    exact = F.when(v < low, near - 1).when(v >= high, near + 1).otherwise(near)
    return F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0)).cast("int")
