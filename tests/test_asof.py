import datetime as dt
import random

from churnkit.plans.asof import latest_as_of


def brute_force(rows, versions):
    return [(*r, max((v for k, t, v in versions if k == r[1] and r[2] is not None and t <= r[2]), default=None)) for r in rows]


def test_latest_as_of_equals_brute_force(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=rng.randrange(3000))
    versions = [(rng.randrange(3), moment(), v) for v in range(60)] + [(0, start + dt.timedelta(minutes=600), 100 + k) for k in range(50)]
    rows = [(i, rng.randrange(4), moment()) for i in range(500)] + [(900, 1, None), (901, None, start), (902, 0, start + dt.timedelta(minutes=600))]
    rows += rows[:2]
    found = latest_as_of(
        spark.createDataFrame(rows, "id long, dataset int, ts timestamp"), spark.createDataFrame(versions, "dataset int, created timestamp, version int"),
        "dataset", "ts", "created", "version",
    )
    assert found.columns == ["id", "dataset", "ts", "version"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(rows, versions), key=str)


def test_many_versions(spark):
    versions = spark.range(30_000).selectExpr("1 AS dataset", "timestamp_seconds(id) AS created", "int(id) AS version")
    rows = spark.range(0, 40_000, 7).selectExpr("id", "1 AS dataset", "timestamp_seconds(id) AS ts")
    found = latest_as_of(rows, versions, "dataset", "ts", "created", "version")
    assert found.where("version <> least(id, 29999)").count() == 0 and found.count() == rows.count()
