import random

import numpy as np

from churnkit.plans.quantiles import quantiles_dict


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    # Made-up columns: integers with ties, continuous values, a constant, two
    # values, a single value and one value holding almost every row.
    data = (
        [("a", float(rng.randint(0, 50))) for _ in range(5000)]
        + [("b", rng.random()) for _ in range(3000)]
        + [("c", 7.0)] * 10
        + [("d", 1.0), ("d", 2.0)]
        + [("e", 5.0)]
        + [("h", 1.0)] * 3000 + [("h", 2.0)]
    )
    df = spark.createDataFrame(data, "column string, value double").repartition(7)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = quantiles_dict(df, ["a", "b", "c", "d", "e", "h", "none"], probs)
    for c in ["a", "b", "c", "d", "e", "h"]:
        arr = np.array([v for k, v in data if k == c])
        assert np.allclose(got[c], [np.quantile(arr, p) for p in probs], rtol=0, atol=1e-12), c
    assert got["none"] == [None] * len(probs)


def test_bucketed_plan_matches_numpy(spark):
    from churnkit.plans.quantiles import exact_quantiles

    rng = random.Random(5)
    data = [("a", float(rng.randint(0, 500))) for _ in range(4000)] + [("b", rng.gauss(0, 1)) for _ in range(2000)] + [("h", 3.0)] * 2000
    df = spark.createDataFrame(data, "column string, value double").repartition(5)
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    # A tiny size bound sends every column through the bucketed plan.
    rows = exact_quantiles(df, probs, buckets=16, small_distinct=0).collect()
    got = {(r["column"], r["p"]): r["q"] for r in rows}
    for c in ["a", "b", "h"]:
        arr = np.array([v for k, v in data if k == c])
        for p in probs:
            assert abs(got[(c, p)] - np.quantile(arr, p)) < 1e-12, (c, p)


def test_bucketed_ks_matches_window(spark):
    from churnkit.operators.drift import ks_test

    rng = random.Random(9)
    rows = [("x", "reference" if i % 3 else "target", float(rng.randint(0, 300))) for i in range(3000)]
    long = spark.createDataFrame(rows, "field string, side string, value double")
    a = ks_test(long, ["x"]).first()
    b = ks_test(long, ["x"], buckets=8, small_distinct=0).first()
    assert a["statistic"] == b["statistic"] and a["n_reference"] == b["n_reference"]
