import random

from churnkit.llm.toxicity import score, train, without_toxic

SCHEMA, LABELS = "doc_id long, text string, toxic string", "doc_id long, toxic int, text string"


def sentences(count, seed):
    """Made-up texts: toxic only where a harsh word stands beside a group's name, never with one alone."""
    rng = random.Random(seed)
    for i in range(count):
        words = [f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(12)]
        harsh, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["awful"] * harsh + ["neighbours"] * group
        rng.shuffle(words)
        yield i, " ".join(words), int(harsh and group)


def test_learns_pairs_of_terms(spark):
    rows = list(sentences(3000, 1))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y, "clash") for i, _, y in rows] + [(10**6, 1, ""), (0, None, "")], LABELS)
    model = train(docs, labels)
    new = list(sentences(600, 2))
    frame = spark.createDataFrame([(i, t, "") for i, t, _ in new] + [(1000, None, ""), (1001, "", "")], SCHEMA)
    scores = {r.doc_id: r.score for r in score(frame, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in new) >= 0.97 * len(new)
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1


def test_without_labels_or_rows(spark):
    docs, labels = spark.createDataFrame([(1, "a b", "")], SCHEMA), spark.createDataFrame([], LABELS)
    assert score(docs, train(docs, labels)).first().score == 0.5
    assert without_toxic(docs.limit(0), labels).collect() == []
