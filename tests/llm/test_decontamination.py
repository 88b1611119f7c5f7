import random

from test_jaccard_join import shingles

from churnkit.llm.decontamination import contaminated, without_contamination

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def test_equals_exact_containment(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [" ".join(word() for _ in range(n)) for n in (3, 5, 6, 7, 9, 14, 30, 30, 60, 150)] + [None, "", " "]
    items.append(items[6])
    docs = [None, "", "  ", items[0], items[0].upper()]
    for size in (0, 20, 500, 40_000):
        for k in range(3, 10):
            passage = items[k].split()
            cut = rng.randrange(0, len(passage) // 3)
            body = [word() for _ in range(size)]
            at = rng.randrange(size + 1)
            docs.append(" \n".join(body[:at] + passage[cut:] + body[at:]))
    want = set()
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            if shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item)):
                want.add((d, i))
    frame = spark.createDataFrame([(d, t, "x") for d, t in enumerate(docs)], DOCS)
    tests = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], ITEMS)
    for block in (1 << 20, 300):
        found = contaminated(frame, tests, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = without_contamination(frame, tests)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {d for d, _ in want}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert contaminated(docs, items).collect() == []
