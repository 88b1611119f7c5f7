import random

import pytest

from churnkit.llm import repeated_text
from churnkit.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, start string"


def brute(rows):
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < doc:
                gone[p : p + 50] = b"\1" * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield doc, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)


def texts():
    rng = random.Random(9)
    letters = lambda n, alphabet="abcdefgh é": "".join(rng.choice(alphabet) for _ in range(n))
    passages = [letters(n) for n in (48, 49, 50, 51, 60, 90, 200, 700)]
    yield from [None, "", "short", "a" * 49, "a" * 50, "a" * 300, "ab" * 200, "a" * 120, passages[6], passages[6], passages[6][:80]]
    for _ in range(150):
        parts = [letters(rng.randrange(0, 120)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randrange(1, 6))]
        yield "".join(p[rng.randrange(3) :] if rng.random() < 0.3 else p for p in parts)


def test_equals_brute_force(spark):
    rows = list(enumerate(texts()))
    random.Random(1).shuffle(rows)
    found = remove_repeats(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)).collect()
    assert {(*r[:4], bytes(r[4])) for r in found} == set(brute(rows))


def test_blocks_cut_a_long_text_without_loss():
    rng = random.Random(3)
    data = repeated_text.np.frombuffer(bytes(rng.randrange(97, 123) for _ in range(150_000)), "uint8")
    covered = [(int(s), int(n)) for _, _, start, size in repeated_text._blocks(data) for s, n in zip(start, size)]
    assert covered[0][0] == 0 and sum(n for _, n in covered) == len(data) - 49
    assert all(a + n == b for (a, n), (b, _) in zip(covered, covered[1:]))


@pytest.mark.parametrize("rows", [[], [(1, None, "")]])
def test_empty_tables(spark, rows):
    assert [r.n_bytes for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()] == [0] * len(rows)
