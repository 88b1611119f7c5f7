"""What each quality filter removes, by every order in which the filters can run.

Five filters judge a whole text; each letter names the condition that makes it fail:

* ``A``: fewer than 100 words
* ``B``: under 80 % of the words are distinct
* ``C``: over 10 % of the characters are capitals from A to Z
* ``D``: one of ``#$%&*|`` occurs
* ``E``: the same text belongs to a smaller ``doc_id``

The documents shrink to one mask cell per part and set of failed filters. Each
cell is folded along all 120 orders, which gives 600 structs weighted by the
cell's counts, and the cells of a part are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import keep
from churnkit.spec import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
WORD = r"[^\x20\x09-\x0D]+"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEPS_TYPE = f"array<struct<filter_order: string, step: int, {', '.join(f'{c}: bigint' for c in COUNTS)}>>"


def failed_filters(text: Column) -> Column:
    """The letters among A to D whose condition ``text`` meets."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    conditions = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in conditions.items()])


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part by the filters that they fail."""
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.coalesce("lang", F.lit("")).alias("part"), "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), failed_filters(text).alias("failed"),
    )
    judged = keep(judged, "filter-masks")  # texts are read once, whatever follows needs some 60 bytes a row
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        judged.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
        .groupBy("part", F.concat("failed", F.when(copy, "E").otherwise("")).alias("failed"))
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def folded(cell: DataFrame) -> Column:
    """The counts of a mask cell at each step of each order, in the order of ``ORDERS``."""
    failed, n = cell["failed"], cell["n"]

    def weight(condition: Column, count: Column = n) -> Column:
        return F.when(condition, count).otherwise(0)

    def along(order: Column) -> Column:
        def apply(state: Column, letter: Column) -> Column:
            there, fails = state["there"], F.contains(failed, letter)
            step = F.struct(
                order, F.size(state["steps"]) + 1, weight(there & ~fails), weight(there & fails), weight(~there & fails), weight(failed == letter),
                weight(there & fails, cell["good"]), weight(there & fails, cell["toxic"]),
            )
            return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(step).cast(STEPS_TYPE)).alias("steps"))

        start = F.struct(F.lit(True).alias("there"), F.array().cast(STEPS_TYPE).alias("steps"))
        return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])

    return F.flatten(F.transform(F.lit(ORDERS), along))


def _added(a: Column, b: Column) -> Column:
    return F.struct(a["filter_order"].alias("filter_order"), a["step"].alias("step"), *[(a[c] + b[c]).alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """600 rows per part: what each step of each filter order keeps, removes and loses.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (the part), ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. A null text
    counts as empty, a null ``lang`` as the empty part. A null ``doc_id`` has no
    smaller one, so it never fails ``E``; rows that repeat an id fail it together
    or not at all. A document is good or toxic if any label row says so. Without
    documents there are no rows.
    """
    cells = mask_cells(docs, labels)
    steps = cells.select("part", folded(cells).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))  # 32 cells at most
    total = steps.select("part", F.aggregate(F.slice("cells", 2, 32), F.col("cells")[0], lambda a, b: F.zip_with(a, b, _added)).alias("steps"))

    def removed(letter: str) -> Column:
        steps = F.filter("steps", lambda s: F.substr(s["filter_order"], s["step"], F.lit(1)) == letter)
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, s: n + s["removed"])

    rows = total.select("part", F.create_map(*[x for f in FILTERS for x in (F.lit(f), removed(f))]).alias("shapley"), F.inline("steps"))
    return rows.select("part", "filter_order", "step", *COUNTS, F.col("shapley")[F.substr("filter_order", "step", F.lit(1))].alias("shapley"))


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of the documents table, by language."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
