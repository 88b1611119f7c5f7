import pytest
from pyspark.sql import functions as F

from churnkit.operators import split
from churnkit.plans.ranking import exclusive_offsets, expand_counts

from oracle import assert_same, duck

CASES = [
    (split.head_job, split.HEAD_SQL),
    (split.seeded_shuffle_job, split.SEEDED_SHUFFLE_SQL),
    (split.train_test_split_job, split.TRAIN_TEST_SPLIT_SQL),
    (split.balanced_split_job, split.BALANCED_SPLIT_SQL),
    (split.stratified_folds_job, split.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def test_split_sizes_are_exact(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(5)], "CustomerID long, Churn long")
    counts = {r["split"]: r["count"] for r in split.train_test_split(df, test_size=0.3).groupBy("split").count().collect()}
    assert counts == {"train": 3, "test": 2}
    bal = split.balanced_split(df, test_size=0.5)
    assert bal.first()["min_subset"] == 2
    counts = {r["split"]: r["count"] for r in bal.groupBy("split").count().collect()}
    assert counts == {"train": 2, "test": 3}


def test_positions_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("CustomerID"))
    a = split.seeded_shuffle(df.repartition(7)).orderBy("position").collect()
    b = split.seeded_shuffle(df.repartition(1)).orderBy("position").collect()
    assert a == b
    assert [r["position"] for r in a] == list(range(2000))


def test_hot_key_is_expanded_in_chunks(spark):
    # One key holds most rows; chunked expansion must give every copy a position.
    units = spark.createDataFrame([(1, 5000, 0), (2, 3, 5000)], "k long, n long, start long")
    out = expand_counts(units, "n", "start", "pos", chunk=64, spread=4)
    positions = sorted(r["pos"] for r in out.collect())
    assert positions == list(range(5003))


def test_offsets_count_copies_before(spark):
    units = spark.createDataFrame([(1, 10, 3), (2, 20, 1), (3, 5, 2)], "k long, h long, n long")
    starts = {r["k"]: r["start"] for r in exclusive_offsets(units, "h", ["k"], "n").collect()}
    assert starts == {3: 0, 1: 2, 2: 5}


@pytest.mark.parametrize("test_size", [0.01, 0.2, 0.5, 0.8, 0.99])
def test_split_divides_the_copies_of_one_customer(spark, test_size):
    ids = [i for i in range(300) for _ in range(1 + i % 3)] + [7] * 500
    df = spark.createDataFrame([(i, "x") for i in ids], "CustomerID long, fold string").repartition(5)
    order = [r["CustomerID"] for r in split.seeded_shuffle(df).orderBy("position").collect()]
    n = split.test_count(len(ids), test_size)
    found = split.train_test_split(df, test_size=test_size)
    assert sorted(r["CustomerID"] for r in found.where("split = 'test'").collect()) == sorted(order[:n])
    assert sorted(r["CustomerID"] for r in found.where("split = 'train'").collect()) == sorted(order[n:])


def test_boundary_is_found_among_many_keys(spark, monkeypatch):
    monkeypatch.setattr(split, "NEAR_KEYS", 3)
    df = spark.range(20_000).withColumnRenamed("id", "CustomerID")
    found = split.train_test_split(df).where("split = 'test'")
    assert found.exceptAll(split.seeded_shuffle(df).where("position < 4000").select("CustomerID", F.lit("test").alias("split"))).count() == 0
    assert found.count() == 4000
    assert split.train_test_split(df.limit(0)).count() == 0
