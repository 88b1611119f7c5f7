"""Reproducible order, splits and folds, independent of partitioning.

Every order is by a seeded MD5 hash of the customer key, then the key. Rows
that are equal in the key are copies, so they are collapsed into one unit
with a count before ranking (see ``churnkit.plans.ranking``), which keeps a
customer that holds a large share of rows from landing in a single task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import col, seeded_hash
from churnkit.plans.ranking import HASH_BITS, exclusive_offsets, expand_counts, overlap
from churnkit.spec import ECOM, read_table

SEED = 42
TEST_SIZE = 0.2


def test_count(n: int, test_size: float = TEST_SIZE) -> int:
    """ceil(test_size * n), computed exactly from the decimal test size."""
    return math.ceil(Fraction(str(test_size)) * n)


def balanced_train_count(m: int, test_size: float = TEST_SIZE) -> int:
    """floor(m * (1 - test_size)), computed exactly."""
    return math.floor(Fraction(m) * (1 - Fraction(str(test_size))))


def _units(df: DataFrame, key: str, seed: int) -> tuple[DataFrame, list[str]]:
    cols = df.columns
    units = df.groupBy(*[col(c) for c in cols]).agg(F.count("*").alias("_n"))
    return units.withColumn("_h", seeded_hash(col(key), seed)), cols


def head(df: DataFrame, n: int = 300, key: str = "CustomerID") -> DataFrame:
    """First ``n`` rows by key with a 0-based position (a top-k, not a sort)."""
    top = df.orderBy(col(key)).limit(n)
    return top.withColumn("position", (F.row_number().over(Window.orderBy(col(key))) - 1).cast("int"))


def seeded_shuffle(df: DataFrame, key: str = "CustomerID", seed: int = SEED) -> DataFrame:
    """(position, key, h): every row placed in seeded hash order."""
    units = df.groupBy(col(key)).agg(F.count("*").alias("_n")).withColumn("h", seeded_hash(col(key), seed))
    ranked = exclusive_offsets(units, "h", [key], "_n")
    return expand_counts(ranked, "_n", "start", "position").select("position", col(key), "h")


def split_with_folds(df: DataFrame, key: str = "CustomerID", label: str = "Churn", test_size: float = TEST_SIZE,
                     seed: int = SEED, cv: int | None = 2) -> DataFrame:
    """All rows with ``split`` ('train'/'test') and, for training rows, ``fold``.

    The first ceil(test_size * n) rows in hash order are the test split.
    Folds number the training rows of each label value in hash order,
    modulo ``cv``, so every fold keeps the class ratio. Only training rows are
    sorted, and only if there are folds.
    """
    cols = [col(c) for c in df.columns]
    marked = train_test_split(df, key, test_size, seed)
    no_fold = F.lit(None).cast("int").alias("fold")
    if not cv:
        return marked.select(*cols, "split", no_fold)
    trains = marked.where("split = 'train'").select(*cols)
    rows = trains.select(col(label), seeded_hash(col(key), seed).alias("_h"), F.lit(1).cast("bigint").alias("_n"))
    ranked = exclusive_offsets(_units(trains, key, seed)[0], "_h", [key], "_n", partition_cols=[label], out="_cstart", counted=rows)
    trains = expand_counts(ranked, "_n", "_cstart", "_pos")
    trains = trains.select(*cols, F.lit("train").alias("split"), F.pmod(F.col("_pos"), F.lit(cv)).cast("int").alias("fold"))
    return trains.unionByName(marked.where("split = 'test'").select(*cols, "split", no_fold))


#: Keys near the boundary that are looked at one by one.
NEAR_KEYS = 10_000


def _boundary(order: DataFrame, position: int) -> tuple[int, object, int, int]:
    """(hash, key, rows before, copies) of the key at ``position`` in (hash, key) order.

    Counts by the leading bits of the hash lead to ever smaller ranges, 4,096 at a
    time, until few keys are left.
    """
    before, shift = 0, HASH_BITS
    while True:
        shift -= 12
        ranges = order.groupBy(F.shiftright("h", shift).alias("range")).agg(F.count("*").alias("n")).orderBy("range").collect()
        for r in ranges:
            if before + r["n"] > position:
                break
            before += r["n"]
        order = order.where(F.shiftright("h", shift) == r["range"])
        if r["n"] <= NEAR_KEYS or shift == 0:
            break
    for r in order.groupBy("h", "key").agg(F.count("*").alias("n")).orderBy("h", "key").toLocalIterator():
        if before + r["n"] > position:
            return r["h"], r["key"], before, r["n"]
        before += r["n"]
    raise ValueError(f"no row at position {position}")


def train_test_split(df: DataFrame, key: str = "CustomerID", test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """All rows with ``split``: the first ceil(test_size * n) in hash order are test.

    Only the key column is read to find where the test rows end; the rows are then
    marked where they lie. A customer whose copies fall on both sides is the one
    exception: its copies are counted and dealt out.
    """
    h = F.coalesce(seeded_hash(col(key), seed), F.lit(-1))
    n_test = test_count(df.count(), test_size)
    if n_test == 0:
        return df.withColumn("split", F.lit("train"))
    last_hash, last_key, before, copies = _boundary(df.select(h.alias("h"), col(key).alias("key")), n_test - 1)
    here = (h == last_hash) & col(key).eqNullSafe(F.lit(last_key))
    marked = df.withColumn("split", F.when((h < last_hash) | (h == last_hash) & (col(key) < last_key) | here, "test").otherwise("train"))
    in_test = n_test - before
    if in_test == copies:
        return marked
    units = df.where(here).groupBy(*[col(c) for c in df.columns]).agg(F.count("*").alias("_n"))
    ranked = exclusive_offsets(units.withColumn("_h", F.lit(0).cast("long")), "_h", df.columns, "_n")
    divided = expand_counts(ranked, "_n", "start", "_at").withColumn("split", F.when(F.col("_at") < in_test, "test").otherwise("train"))
    return marked.where(~here).unionByName(divided.select(*[col(c) for c in df.columns], "split"))


def balanced_split(df: DataFrame, key: str = "CustomerID", label: str = "Churn", test_size: float = TEST_SIZE,
                   seed: int = SEED, strict: bool = False, cv: int | None = None) -> DataFrame:
    """Undersampled split with equal class sizes.

    With m the smaller class size and k = floor(m * (1 - test_size)), each
    class gives hash-order positions [0, k) to train and [k, m] to test: the
    larger class gives one extra test row, as the original flow does. With
    ``strict`` the test slice is [k, m). With ``cv``, training rows also get
    ``fold`` = class position mod cv.
    """
    labelled = df.where(col(label).isNotNull())
    units, cols = _units(labelled, key, seed)
    sizes = [r[1] for r in units.groupBy(col(label)).agg(F.sum("_n")).collect()]
    m = min(sizes) if sizes else 0
    k = balanced_train_count(m, test_size)
    hi = m if strict else m + 1
    ranked = exclusive_offsets(units, "_h", [key], "_n", partition_cols=[label])
    keep = [col(c) for c in cols]
    n_train = overlap(F.lit(0), F.lit(k), F.col("start"), F.col("_n"))
    n_test = overlap(F.lit(k), F.lit(hi), F.col("start"), F.col("_n"))
    train = ranked.select(*keep, "start", n_train.alias("_m")).where("_m > 0")
    if cv:
        train = expand_counts(train, "_m", "start", "_pos")
        fold = F.pmod(F.col("_pos"), F.lit(cv)).cast("int")
    else:
        train = expand_counts(train, "_m")
        fold = F.lit(None).cast("int")
    train = train.select(*keep, F.lit("train").alias("split"), fold.alias("fold"))
    test = expand_counts(ranked.select(*keep, n_test.alias("_m")).where("_m > 0"), "_m")
    test = test.select(*keep, F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold"))
    out = train.unionByName(test).withColumn("min_subset", F.lit(m).cast("bigint"))
    return out if cv else out.drop("fold")


# ---------------------------------------------------------------- jobs


def head_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 300 customers by id, as the drift reference takes them."""
    df = read_table(spark, root, ECOM.table, ["CustomerID", "Churn", "Tenure", "Gender"])
    return head(df, 300).select("position", "CustomerID", "Churn", "Tenure", "Gender")


def seeded_shuffle_job(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row placed in the seeded hash order."""
    return seeded_shuffle(read_table(spark, root, ECOM.table, ["CustomerID"]))


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer row marked train or test (test share 0.2, seed 42)."""
    return train_test_split(read_table(spark, root, ECOM.table, ["CustomerID", "Churn"])).select("CustomerID", "Churn", "split")


def balanced_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Undersampled train/test rows with equal class sizes."""
    return balanced_split(read_table(spark, root, ECOM.table, ["CustomerID", "Churn"])).select(
        "CustomerID", "Churn", "split", "min_subset"
    )


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with a class-balanced cross-validation fold."""
    folds = split_with_folds(read_table(spark, root, ECOM.table, ["CustomerID", "Churn"]), cv=2)
    return folds.where("split = 'train'").select("CustomerID", "Churn", "fold")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HASH = "('0x' || substr(md5('42:' || CustomerID::VARCHAR), 1, 15))::BIGINT"

HEAD_SQL = """
SELECT (row_number() OVER (ORDER BY CustomerID) - 1)::INTEGER AS position, CustomerID, Churn, Tenure, Gender
FROM ecom_customers ORDER BY CustomerID LIMIT 300
"""

SEEDED_SHUFFLE_SQL = f"""
WITH t AS (SELECT CustomerID, {_HASH} AS h FROM ecom_customers)
SELECT row_number() OVER (ORDER BY h, CustomerID) - 1 AS position, CustomerID, h FROM t
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH t AS (SELECT CustomerID, Churn, {_HASH} AS h FROM ecom_customers),
r AS (SELECT *, row_number() OVER (ORDER BY h, CustomerID) - 1 AS pos, count(*) OVER () AS n FROM t)
SELECT CustomerID, Churn, CASE WHEN pos < ceil(n / 5) THEN 'test' ELSE 'train' END AS split FROM r
"""

BALANCED_SPLIT_SQL = f"""
WITH t AS (SELECT CustomerID, Churn, {_HASH} AS h FROM ecom_customers WHERE Churn IS NOT NULL),
c AS (SELECT min(n) AS m FROM (SELECT Churn, count(*) AS n FROM t GROUP BY Churn)),
k AS (SELECT m, (m * 4) // 5 AS k FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY Churn ORDER BY h, CustomerID) - 1 AS pos FROM t)
SELECT CustomerID, Churn, CASE WHEN pos < k THEN 'train' ELSE 'test' END AS split, m::BIGINT AS min_subset
FROM r, k WHERE pos <= m
"""

STRATIFIED_FOLDS_SQL = f"""
WITH t AS (SELECT CustomerID, Churn, {_HASH} AS h FROM ecom_customers),
r AS (SELECT *, row_number() OVER (ORDER BY h, CustomerID) - 1 AS pos, count(*) OVER () AS n FROM t),
tr AS (SELECT * FROM r WHERE pos >= ceil(n / 5))
SELECT CustomerID, Churn, ((row_number() OVER (PARTITION BY Churn ORDER BY h, CustomerID) - 1) % 2)::INTEGER AS fold FROM tr
"""
