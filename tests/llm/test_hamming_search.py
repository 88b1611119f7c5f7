import numpy as np

from churnkit.llm.hamming_search import nearest

SCHEMA = "vec_id long, embedding array<float>, distance string"


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 64))
    vectors = np.concatenate([centres[rng.integers(0, 20, 500)] + rng.normal(size=(500, 64)) * 0.6, rng.normal(size=(200, 64)), np.repeat(centres[:1], 150, axis=0)])
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(9001, None, ""), (9020, None, ""), (9002, [1.0, None, float("nan")], "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    bits = np.zeros((len(vectors) + 1, 64), dtype=bool)
    bits[:-1] = vectors > 0
    bits[-1, 0] = True
    ids = [*range(len(vectors)), 9002]
    assert set(found) == set(range(0, len(vectors), 20))
    for q, best in found.items():
        assert best == sorted(zip((bits != bits[q]).sum(axis=1).tolist(), ids))[:7]


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0, -1.0], "")], SCHEMA)
    assert nearest(empty, one).collect() == nearest(one, empty).collect() == []
    assert [tuple(r) for r in nearest(one, one).collect()] == [(1, 1, 1, 0)]
