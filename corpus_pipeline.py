"""From raw documents to token ids: each stage filters or rewrites what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm import stages
from churnkit.session import keep
from churnkit.spec import read_table

#: Rows that Spark and a Python task pass each other at once. Texts are long, and every core holds a few such batches.
BATCH_CONF, ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact_personal_data),
    ("encoding", stages.encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of ``root``, each over the written result of the one before."""
    docs, before = read_table(spark, root, "documents"), spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(min(int(before), ROWS_AT_ONCE) if int(before) > 0 else ROWS_AT_ONCE))
    try:
        for name, stage in STAGES:
            docs = keep(stage(spark, docs, root), f"pipeline-{name}")
    finally:
        spark.conf.set(BATCH_CONF, before)
    return docs
