from churnkit.llm.stages import drop_near_duplicates
from churnkit.session import keep

STORY = " ".join(f"word{i}" for i in range(60))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    """Made-up rows: ids are missing or repeated on purpose."""
    rows = [
        (None, "a clean text that nothing else in this table repeats"),
        (None, "another clean text without an id, also the only one"),
        (7, STORY), (7, STORY), (None, STORY + " end"), (9, STORY + " end"),
        (3, "the same row with the same id stands here twice"), (3, "the same row with the same id stands here twice"),
        (4, "one id for two different texts, this is the first"), (4, "and here comes the second one, which has other words"),
        (None, "only copies without an id are in this group"), (None, "only copies without an id are in this group"),
        (5, ""), (5, ""), (5, None), (6, ""),
    ]
    docs = keep(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    left = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    wanted = set(rows) - {(None, STORY + " end"), (9, STORY + " end")}
    assert len(left) == len(wanted) and set(left) == wanted
