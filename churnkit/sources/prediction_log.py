"""The prediction log: reading, de-duplicating, labelling and appending.

The log is an append-only Parquet table partitioned by dataset. Appends are
idempotent per micro-batch id: each batch is written to its own folder, which
a replay overwrites with the same rows, and requests already written by an
earlier batch are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import records as R
from churnkit.session import file_stream, new_work_dir, path_exists
from churnkit.spec import DatasetSpec, read_table

LOG_TABLE = "prediction_log"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("dataset", T.IntegerType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("fallback", T.BooleanType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)

# Drift sides: requests logged before this instant are the reference.
DRIFT_CUTOFF = "2026-03-16 00:00:00"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_TABLE)


def first_per_request(log: DataFrame) -> DataFrame:
    """One row per request_id: the earliest ts, ties to the smallest log_id.

    A grouped ``min`` over a struct led by (ts, log_id) is a partial
    aggregate: no window, no sort of the whole log.
    """
    rest = [c for c in log.columns if c not in ("request_id", "ts", "log_id")]
    best = log.groupBy("request_id").agg(F.min(F.struct("ts", "log_id", *rest)).alias("_b"))
    return best.select("request_id", "_b.ts", "_b.log_id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def labelled(log: DataFrame) -> DataFrame:
    """First log row per request whose record carries a known 0/1 label.

    Adds ``actual`` (the label) and ``routed`` (2 for at most 13 keys, else 1).
    Only these values are shuffled, not the records.
    """
    parsed = log.select("request_id", "ts", "log_id", "prediction", R.parse(F.col("record")).alias("v"))
    v = F.col("v")
    read = parsed.select(
        "request_id", "ts", "log_id", "prediction", F.when(R.is_object(v), R.label_from_record(v, "Churn")).alias("actual"),
        R.route_dataset(R.key_count(v)).alias("routed"),
    )
    return first_per_request(read).where("actual IS NOT NULL").select("request_id", "prediction", "actual", "routed")


def logged_features(log: DataFrame, spec: DatasetSpec) -> DataFrame:
    """(request_id, ts, prediction, features...) of the requests whose record has the shape of ``spec``, first log row per request.

    Features are read strictly by type before the rows of a request meet, so the
    records themselves are not shuffled.
    """
    parsed = log.select("request_id", "ts", "log_id", "prediction", R.parse(F.col("record")).alias("v"))
    keyed = parsed.select("*", R.key_count(F.col("v")).alias("keys"))
    has_shape = F.col("keys").isNotNull() & (R.route_dataset(F.col("keys")) == spec.number)
    features = F.struct(*R.typed_record(F.col("v"), T.StructType(spec.feature_fields)))
    read = keyed.select("request_id", "ts", "log_id", "prediction", F.when(has_shape, features).alias("features"))
    return first_per_request(read).where("features IS NOT NULL").select("request_id", "ts", "prediction", "features.*")


def scan(log: DataFrame) -> DataFrame:
    """The log without its storage id, every record key exposed as text."""
    fields = F.from_json(F.col("record"), "map<string,string>")
    v = R.parse(F.col("record"))
    fields = F.when(R.is_object(v), fields)
    return log.select(
        "request_id", "ts", "dataset", "model_version", "fallback", "prediction",
        F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"),
    ).withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.col("n_fields")))


def status(log: DataFrame) -> DataFrame:
    """Number of log rows and the newest entry (ties to the largest log_id)."""
    newest = F.max(F.struct("ts", "log_id", "prediction"))
    return log.agg(F.count("*").alias("n_records"), newest.alias("_m")).select(
        "n_records", F.col("_m.ts").alias("last_ts"), F.col("_m.log_id").alias("last_log_id"), F.col("_m.prediction").alias("last_prediction")
    )


# ---------------------------------------------------------------- appends


def with_dataset(rows: DataFrame) -> DataFrame:
    """Fill a missing dataset from the record's shape."""
    v = R.parse(F.col("record"))
    return rows.withColumn("dataset", F.coalesce(F.col("dataset"), R.route_dataset(R.key_count(v))).cast("int"))


def append_batch(table_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch to the log table, idempotently.

    Rows already present from earlier batches are skipped; within the batch the
    earliest row per request wins. The batch folder is overwritten, so a
    replayed batch id writes the same rows again instead of adding copies.
    """
    spark = batch.sparkSession
    rows = with_dataset(first_per_request(batch))
    earlier = _existing(spark, table_dir, before=batch_id)
    if earlier is not None:
        # Only ids inside this batch's range can match: the range filter is
        # pushed to the Parquet scan and skips row groups of older batches.
        lo, hi = rows.agg(F.min("request_id"), F.max("request_id")).first()
        if lo is not None:
            seen = earlier.where(F.col("request_id").between(lo, hi)).select("request_id").distinct()
            rows = rows.join(seen, "request_id", "left_anti")
    (
        rows.select("request_id", "ts", "log_id", "dataset", "model_version", "fallback", "prediction", "record")
        .write.mode("overwrite")
        .partitionBy("dataset")
        .parquet(f"{table_dir}/batch={batch_id}")
    )


def _existing(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    if not path_exists(spark, table_dir):
        return None
    df = spark.read.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(table_dir)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    df = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/batch=*")
    return df.drop("batch")


def append_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, max_files: int | None = None,
                  file_glob: str | None = None):
    """Run the log source (a folder of Parquet files, optionally filtered by
    ``file_glob``) as a stream into the table, one idempotent append per
    micro-batch; returns the finished query."""
    stream = file_stream(spark, LOG_SCHEMA, source_dir, file_glob, max_files)
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: append_batch(table_dir, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- jobs


def scan_prediction_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Every log row with its record's fields exposed as a map."""
    return scan(read_log(spark, root))


def log_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Size of the prediction log and its newest entry."""
    return status(read_log(spark, root))


def append_prediction_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the answered requests into a fresh log table and read it back."""
    work = new_work_dir(spark, "prediction-log")
    append_stream(spark, root, f"{work}/table", f"{work}/checkpoint", file_glob=f"{LOG_TABLE}.parquet")
    return read_appended(spark, f"{work}/table").select(
        "request_id", "ts", "dataset", "model_version", "fallback", "prediction", "record"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIRST_PER_REQUEST_SQL = """
first_log AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, log_id) AS rn FROM prediction_log) WHERE rn = 1
)"""

LOG_STATUS_SQL = """
SELECT count(*) AS n_records, max(ts) AS last_ts,
       arg_max(log_id, (ts, log_id)) AS last_log_id, arg_max(prediction, (ts, log_id)) AS last_prediction
FROM prediction_log
"""

APPEND_PREDICTION_LOG_SQL = "WITH " + FIRST_PER_REQUEST_SQL + """
SELECT request_id, ts,
       coalesce(dataset, CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' AND len(json_keys(record)) <= 13 THEN 2 ELSE 1 END)::INTEGER AS dataset,
       model_version, fallback, prediction, record
FROM first_log
"""

SCAN_PREDICTION_LOG_SQL = """
WITH o AS (
  SELECT *, json_valid(record) AND json_type(record) = 'OBJECT' AS is_obj FROM prediction_log
), m AS (
  SELECT *, CASE WHEN is_obj THEN map_from_entries(
           list_transform(json_keys(record), lambda k: {'key': k, 'value':
             CASE WHEN json_type(record, '$."' || k || '"') = 'NULL' THEN NULL
                  ELSE json_extract_string(record, '$."' || k || '"') END})) END AS fields
  FROM o
)
SELECT request_id, ts, dataset, model_version, fallback, prediction,
       CASE WHEN is_obj THEN cardinality(fields)::INTEGER END AS n_fields, fields
FROM m
"""
