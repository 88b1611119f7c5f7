import random
import re

import numpy as np
import pyarrow as pa

from churnkit.llm import jaccard_join
from churnkit.llm.jaccard_join import jaccard_components, signatures
from churnkit.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {(i, len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def check(spark, rows):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert {tuple(r) for r in jaccard_components(frame).collect()} == brute(rows)


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "a b c", "A  b\nc", "a b c d e", "a b c d e f", "a b c d e f"]
    for size in (8, 12, 30, 90, 400):
        base = [f"w{rng.randrange(10**5)}" for _ in range(size)]
        texts += [edited(rng, base, e) for e in (0, 0, 1, 1, 2, 3, 4, size // 20, size // 30)]
        texts += [" ".join(base[: size - cut]) for cut in (1, size // 10, size // 6, size // 5)]
    passage = [f"p{i}" for i in range(40)]
    texts += [" ".join([f"u{i}-{k}" for k in range(15)] + passage) for i in range(30)]
    check(spark, list(enumerate(texts)))


def test_large_group_of_near_copies(spark):
    """More near copies than a small group holds, not all of them linked with the first."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    check(spark, [(i, edited(rng, base, i % 4)) for i in range(120)])


def test_large_group_just_under_the_threshold(spark):
    """Copies that each link with the original at most, and a pair that links only with each other."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    far = edited(rng, base, 6).split()
    rows = [edited(rng, base, 3 + i % 3) for i in range(150)] + [" ".join(far), edited(rng, far, 1), " ".join(base)]
    check(spark, list(enumerate(rows)))


def test_repeated_and_null_ids(spark):
    """Made-up rows: one id stands for different texts, others have none."""
    rng = random.Random(4)
    one, two = ([f"{c}{i}" for i in range(80)] for c in "ab")
    rows = [(5, " ".join(one)), (5, " ".join(two)), (5, " ".join(two)), (3, edited(rng, one, 1)), (4, edited(rng, two, 1)),
            (None, edited(rng, one, 1)), (None, "alone and without an id here")]
    found = jaccard_components(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (4, 4), (5, 3), (5, 4), (5, 4)]


def test_signatures_of_linked_sets_meet():
    """Every pair at or just above the threshold shares a signature, at all sizes."""
    rng = np.random.default_rng(1)
    for trial in range(3000):
        size = int(rng.integers(4, 300))
        both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        apart = size // 4
        mine = int(rng.integers(0, apart + 1))
        extra = rng.integers(0, 1 << 63, apart, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        a, b = (signatures(np.sort(np.concatenate([both, e])), 80) for e in (extra[:mine], extra[mine:]))
        assert not apart or len(np.intersect1d(a, b)), (size, mine)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIGNATURES_AT_ONCE", 1000)
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(200)]
    batch = pa.record_batch({"text": pa.array(texts)})
    sizes = [b.num_rows for b in jaccard_join._sign("text", 80)(iter([batch, batch]))]
    most = max(len(signatures(shingle_set(t), 80)) for t in jaccard_join.utf8(batch["text"]))
    assert sum(sizes) >= 200 and max(sizes) < 1000 + most


def test_near_copies_meet_at_their_centre(spark, monkeypatch):
    """Copies that link with the original only leave hardly any pairs for the last step."""
    pairs, across = [], jaccard_join._across

    def counted(members, percent):
        found = across(members, percent)
        pairs.append(found.distinct().count())
        return found

    monkeypatch.setattr(jaccard_join, "_across", counted)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(100)]
    check(spark, list(enumerate([edited(rng, base, 2) for _ in range(200)] + [" ".join(base)])))
    assert sum(pairs) < 20
