"""Classification metrics from (group, actual, predicted) rows.

Every metric is derived from the confusion counts, a grouped aggregate with
at most four cells per group, so the rows never leave their partitions
except as partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.sources.prediction_log import labelled, read_log

LABELS = (0, 1)


def confusion(df: DataFrame, group: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (group, actual, predicted), zero cells included."""
    counts = df.groupBy(group, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count("*").alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a in LABELS for p in LABELS])
    grid = df.select(group).distinct().select(group, F.explode(cells).alias("c")).select(group, F.col("c.a").alias("actual"), F.col("c.p").alias("predicted"))
    return grid.join(counts, [group, "actual", "predicted"], "left").select(
        group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def accuracy(df: DataFrame, group: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return df.groupBy(group).agg(
        F.count("*").alias("n"), F.count_if(F.col(actual) == F.col(predicted)).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def balanced_accuracy(df: DataFrame, group: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Mean recall over the label values that occur."""
    per_class = df.groupBy(group, actual).agg((F.count_if(F.col(actual) == F.col(predicted)) / F.count("*")).alias("recall"))
    return per_class.groupBy(group).agg(F.count("*").cast("int").alias("n_classes"), F.avg("recall").alias("balanced_accuracy"))


def roc_auc(df: DataFrame, group: str, actual: str = "actual", score: str = "predicted") -> DataFrame:
    """P(score of a positive > score of a negative), ties counting one half.

    Rank-sum over distinct scores: per group and score value, positives times
    (negatives with a lower score + half the negatives with that score).
    """
    by_score = df.groupBy(group, F.col(score).alias("s")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")
    )
    below = Window.partitionBy(group).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    out = ranked.groupBy(group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
    )
    return out.select(
        group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def classification_report(df: DataFrame, group: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1, support per class, plus macro and weighted averages."""
    cm = confusion(df, group, actual, predicted)
    rows = []
    for k in LABELS:
        tp = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("n")).otherwise(0))
        fp = F.sum(F.when((F.col("actual") != k) & (F.col("predicted") == k), F.col("n")).otherwise(0))
        fn = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") != k), F.col("n")).otherwise(0))
        rows.append((k, tp, fp, fn))
    agg = cm.groupBy(group).agg(
        *[x.alias(f"{name}{k}") for k, tp, fp, fn in rows for name, x in (("tp", tp), ("fp", fp), ("fn", fn))]
    )
    structs = []
    for k, *_ in rows:
        tp, fp, fn = F.col(f"tp{k}"), F.col(f"fp{k}"), F.col(f"fn{k}")
        p = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        structs.append(F.struct(F.lit(str(k)).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), (tp + fn).cast("bigint").alias("support")))
    per_class = agg.select(group, F.explode(F.array(*structs)).alias("s")).select(group, "s.*")
    total = F.sum("support")
    avgs = per_class.groupBy(group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wp"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wr"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total.cast("double")), F.lit(0.0)).alias("wf"),
        total.cast("bigint").alias("n"),
    )
    summary = avgs.select(
        group,
        F.explode(F.array(
            F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
            F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")),
        )).alias("s"),
    ).select(group, "s.*")
    return per_class.unionByName(summary)


# ---------------------------------------------------------------- jobs over the labelled log


def _log_pairs(spark: SparkSession, root: str) -> DataFrame:
    lab = labelled(read_log(spark, root))
    return lab.select(F.col("routed").cast("int").alias("dataset"), "actual", F.col("prediction").alias("predicted"))


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged predictions against known labels, per dataset, every cell."""
    return confusion(_log_pairs(spark, root), "dataset")


def accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct logged predictions per dataset."""
    return accuracy(_log_pairs(spark, root), "dataset")


def balanced_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean recall over the labels present, per dataset, for logged predictions."""
    return balanced_accuracy(_log_pairs(spark, root), "dataset")


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of logged predictions per dataset."""
    return roc_auc(_log_pairs(spark, root), "dataset")


def classification_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averaged, per dataset."""
    return classification_report(_log_pairs(spark, root), "dataset")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABELLED_LOG_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, log_id) AS rn FROM prediction_log) WHERE rn = 1
), o AS (
  SELECT * FROM f WHERE json_valid(record) AND json_type(record) = 'OBJECT'
), l AS (
  SELECT CASE WHEN len(json_keys(record)) <= 13 THEN 2 ELSE 1 END::INTEGER AS dataset,
         CASE WHEN json_type(record, '$.Churn') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND json_extract(record, '$.Churn')::DOUBLE IN (0, 1) THEN json_extract(record, '$.Churn')::DOUBLE::INTEGER
              WHEN json_type(record, '$.Churn') = 'VARCHAR' AND json_extract_string(record, '$.Churn') = 'No' THEN 0
              WHEN json_type(record, '$.Churn') = 'VARCHAR' AND json_extract_string(record, '$.Churn') = 'Yes' THEN 1 END AS actual,
         prediction AS predicted
  FROM o
), lab AS (SELECT * FROM l WHERE actual IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = LABELLED_LOG_SQL + """
, g AS (SELECT DISTINCT dataset FROM lab), cells AS (SELECT dataset, a, p FROM g, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT cells.dataset, cells.a::INTEGER AS actual, cells.p::INTEGER AS predicted,
       (SELECT count(*) FROM lab WHERE lab.dataset = cells.dataset AND lab.actual = cells.a AND lab.predicted = cells.p) AS n
FROM cells
"""

ACCURACY_SQL = LABELLED_LOG_SQL + """
SELECT dataset, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM lab GROUP BY dataset
"""

BALANCED_ACCURACY_SQL = LABELLED_LOG_SQL + """
, r AS (SELECT dataset, actual, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS recall FROM lab GROUP BY ALL)
SELECT dataset, count(*)::INTEGER AS n_classes, avg(recall) AS balanced_accuracy FROM r GROUP BY dataset
"""

ROC_AUC_SQL = LABELLED_LOG_SQL + """
, s AS (SELECT dataset, predicted AS s, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg FROM lab GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY dataset ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT dataset, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY dataset
"""

CLASSIFICATION_REPORT_SQL = LABELLED_LOG_SQL + """
, k AS (SELECT * FROM (VALUES (0), (1)) t(k)),
c AS (SELECT d.dataset, k.k,
             count(*) FILTER (WHERE l.actual = k.k AND l.predicted = k.k) AS tp,
             count(*) FILTER (WHERE l.actual <> k.k AND l.predicted = k.k) AS fp,
             count(*) FILTER (WHERE l.actual = k.k AND l.predicted <> k.k) AS fn
      FROM (SELECT DISTINCT dataset FROM lab) d CROSS JOIN k JOIN lab l ON l.dataset = d.dataset GROUP BY ALL),
m AS (SELECT dataset, k::VARCHAR AS label,
             coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
             (tp + fn)::BIGINT AS support FROM c),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT dataset, label, precision, recall, f1, support FROM m2
UNION ALL
SELECT dataset, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM m2 GROUP BY dataset
UNION ALL
SELECT dataset, 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT FROM m2 GROUP BY dataset
"""
