"""Steps that turn a documents table into training data.

Each takes (spark, docs, root) and returns the documents it keeps, with all their
columns; ``root`` holds the other tables. ``encode`` ends a pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.decontamination import without_contamination
from churnkit.llm.jaccard_join import jaccard_components
from churnkit.llm.personal_data import redacted
from churnkit.llm.tokens import encode_texts, read_model
from churnkit.llm.toxicity import without_toxic
from churnkit.spec import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows are told apart by their place in the table, so ids may be null or
    repeated; a null id counts as the largest. ``docs`` must come from files,
    whose rows keep their places. Of rows without words, those with the same id
    and text form a group.
    """
    placed = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = jaccard_components(placed, "_row")
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))
    rows = placed.select("_row", "doc_id", F.xxhash64("text", F.col("text").isNull()).alias("text_key")).join(groups, "_row")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    first = rows.groupBy(group, wordless).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return placed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_contamination(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind. ``n_chars`` follows the new text."""
    clean = redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, read_model())
