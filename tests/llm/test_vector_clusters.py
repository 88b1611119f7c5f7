import hashlib
import math
import random

from churnkit.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def brute_force(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    digest = {i: hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in kept if i is not None}
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest.get(r[0], "z"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c for j, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {j: sum(d for _, c, d in found if c == j) for _, j, _ in found}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, inertia[j], sum(inertia.values()), sha[j]) for i, j, d in found]


def test_clusters_equal_brute_force(spark):
    rng = random.Random(13)
    middles = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = []
    for i in range(600):
        spread = rng.choice([0.001, 0.1, 0.5])
        rows.append((i, [float(round(m + rng.gauss(0, spread), 3)) for m in rng.choice(middles)], 0, "x"))
    rows += rows[:3] * 20 + [(700 + k, [0.25 * (k % 2)] * 64, 0, "x") for k in range(40)]  # copies and ties
    rows += [(None, rows[4][1], 0, "x"), (800, [5000.0] * 64, 0, "x"), (801, None, 0, "x"), (802, [1.0] * 63, 0, "x"), (803, [1.0] * 65, 0, "x")]
    rows += [(804 + k, [odd] + [0.0] * 63, 0, "x") for k, odd in enumerate([None, math.nan, math.inf, -math.inf])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    rows = [tuple(r) for r in table.collect()]  # with the components that a float holds
    found = cluster_vectors(table, k=12, rounds=4).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(rows, 12, 4), key=str)


def test_small_tables(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    found = cluster_vectors(spark.createDataFrame([(7, [1e30] + [0.5] * 63, 0, "x"), (8, [-1e30] * 64, 0, "x")], SCHEMA)).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in found} == {(7, 0, 0), (8, 0, 0)}
