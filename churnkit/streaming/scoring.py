"""Structured Streaming jobs over the request stream and the prediction log.

Requests are read with a declared schema from a table of Parquet files. Keyed
state on disk knows the ids of all requests so far and drops retries (rows of
one request_id are copies), however late they come; a batch costs the same after
a year as on the first day. Each micro-batch is written with ``foreachBatch`` to
its own ``batch=<id>`` folder in overwrite mode: a replay after a restart finds
the state as it was, rewrites the same rows, and the checkpoint makes sure no
batch is skipped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import records as R
from churnkit.operators.requests import REQUESTS_SCHEMA, categories_for, category_flags, field_problems, target_dataset
from churnkit.operators.runs import ModelStore, current_models, saved_model
from churnkit.operators.stages import Preparation
from churnkit.plans.asof import latest_as_of
from churnkit.session import file_stream, new_work_dir, path_exists
from churnkit.sources.prediction_log import LOG_SCHEMA
from churnkit.spec import ECOM, SPECS, TELCO, DatasetSpec, read_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = "score_requests.parquet", max_files: int | None = None) -> DataFrame:
    """The first row of each request in the files of ``folder``."""
    return file_stream(spark, REQUESTS_SCHEMA, folder, file_glob, max_files).dropDuplicates(["request_id"])


def train_dataset_model(spark: SparkSession, root: str, spec: DatasetSpec) -> PipelineModel:
    """Preparation plus a depth-5 tree fitted on one customer table."""
    raw = read_table(spark, root, spec.table)
    prep = Preparation.for_spec(spec).fit(raw)
    clf = DecisionTreeClassifier(maxDepth=5, seed=42).fit(prep.transform(raw))
    return PipelineModel(stages=[prep, clf])


def features_from_body(v, spec: DatasetSpec) -> list:
    """Feature columns from a request body: numbers as doubles, text exact."""
    cols = []
    for f in spec.feature_fields:
        dtype = T.DoubleType() if isinstance(f.dataType, T.NumericType) else f.dataType
        cols.append(R.typed_field(v, f.name, dtype).alias(f.name))
    return cols


def predicted(batch: DataFrame, model: PipelineModel, spec: DatasetSpec) -> DataFrame:
    """``batch``, whose bodies ``_v`` are all valid for ``spec``, with an integer ``prediction``."""
    names = [f"_in_{c}" for c in batch.columns]
    rows = batch.select(*[F.col(c).alias(n) for c, n in zip(batch.columns, names)])
    rows = rows.select("*", *features_from_body(F.col("_in__v"), spec))
    return model.transform(rows).select(*[F.col(n).alias(c) for c, n in zip(batch.columns, names)], F.col("prediction").cast("int").alias("prediction"))


def _with_categories(b: DataFrame, spec: DatasetSpec, inline: dict | None, root: str, prefix: str) -> tuple[DataFrame, dict]:
    """Inline category lists when they fit, else join-checked flags on the batch."""
    if inline is not None:
        return b, inline
    flagged = category_flags(b, spec, read_table(b.sparkSession, root, spec.table), prefix)
    return flagged, {f: F.col(f"{prefix}{f}") for f in spec.string_features}


def _write_batch(df: DataFrame, folder: str, batch_id: int, partition: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """All batches written to ``folder``; none where the stream had no batch yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run a stream over all that its source has, one call of ``handle`` per micro-batch, with its state on disk."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # several reads must not repeat the lookup in the state
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DISK_STATE)  # the query keeps the settings that it starts with
    try:
        query = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


# ---------------------------------------------------------------- score one dataset


def score_stream(spark: SparkSession, root: str, work: str, source: str | None = None, file_glob: str | None = "score_requests.parquet",
                 max_files: int | None = None) -> DataFrame:
    """Answer every request against dataset 1: churn 0/1, or invalid."""
    model = train_dataset_model(spark, root, ECOM)
    cats1, _ = categories_for(spark, root)
    out_dir = f"{work}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b, c1 = _with_categories(batch.select("request_id", R.parse(F.col("body")).alias("_v")), ECOM, cats1, root, "_k1_")
        b = b.select("request_id", "_v", field_problems(F.col("_v"), ECOM, c1).isNull().alias("valid")).persist()  # parse and check each body once
        scored = predicted(b.where("valid"), model, ECOM).select("request_id", "valid", F.col("prediction").alias("churn"))
        _write_batch(scored.unionByName(b.where("NOT valid").select("request_id", "valid", F.lit(None).cast("int").alias("churn"))), out_dir, batch_id)
        b.unpersist()

    stream = request_stream(spark, source or root, file_glob, max_files)
    _run(stream, handle, f"{work}/checkpoint")
    return read_batches(spark, out_dir, "request_id bigint, valid boolean, churn int")


def score_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer the request stream against the e-commerce model: churn 0/1 or invalid."""
    return score_stream(spark, root, new_work_dir(spark, "score-stream"))


# ---------------------------------------------------------------- serve end to end


class ServedModels:
    """The newest published model of each dataset, with its version.

    A dataset whose newest version has no readable files gets a depth-5 tree,
    which is published first, so that the log names a version that exists.
    """

    def __init__(self, spark: SparkSession, root: str, store: ModelStore):
        self.store, self.versions, self.models = store, {}, {}
        self.refresh()
        for dataset, spec in ((1, ECOM), (2, TELCO)):
            if dataset not in self.models:
                store.publish(dataset, {"run_id": None}, train_dataset_model(spark, root, spec))
        self.refresh()

    def refresh(self) -> None:
        """Load versions published since the last call."""
        for row in current_models(self.store.versions()).where("dataset IN (1, 2)").collect():
            if row["version"] != self.versions.get(row["dataset"]):
                model = saved_model(self.store.spark, f"{row['model_uri']}/model")
                if model is not None:
                    self.versions[row["dataset"]], self.models[row["dataset"]] = row["version"], model

    def tag(self, batch: DataFrame) -> DataFrame:
        """``batch`` with ``version1`` and ``version2``, which would answer for each dataset."""
        self.refresh()
        return batch.select("*", *[F.lit(self.versions[d]).cast("int").alias(f"version{d}") for d in (1, 2)])

    def answering(self, used: DataFrame) -> list[tuple[int, int, PipelineModel]]:
        """(dataset, version, model) of all versions that ``used`` may name."""
        return [(d, self.versions[d], self.models[d]) for d in (1, 2)]


class ModelsByTime:
    """Every published model; a request is answered by the newest version of its own time.

    Nothing is trained. Models are loaded when a request first needs them.
    """

    def __init__(self, store: ModelStore):
        self.store, self.models = store, {}

    def tag(self, batch: DataFrame) -> DataFrame:
        versions = self.store.versions().select("dataset", "created", "version")
        for d in (1, 2):
            batch = latest_as_of(batch.withColumn("dataset", F.lit(d)), versions, "dataset", "ts", "created", "version")
            batch = batch.drop("dataset").withColumnRenamed("version", f"version{d}")
        return batch

    def answering(self, used: DataFrame) -> list[tuple[int, int, PipelineModel]]:
        needed = {r["model_version"] for r in used.select("model_version").distinct().collect()}
        for r in self.store.versions().where(F.col("version").isin(*(needed - set(self.models)))).collect():
            self.models[r["version"]] = (r["dataset"], r["version"], PipelineModel.load(f"{r['model_uri']}/model"))
        return [self.models[v] for v in sorted(needed)]


ANSWERS = "request_id bigint, status string, dataset int, fallback boolean, model_version int, prediction int, reason string"


def serve(spark: SparkSession, root: str, work: str, source: str | None = None, file_glob: str | None = "score_requests.parquet",
          max_files: int | None = None, store: ModelStore | None = None, by_time: bool = False) -> DataFrame:
    """Parse, route, validate with fallback, score, log accepted requests,
    write rejects with a reason, and answer each request once.

    Models come from ``store``, by default one in the work folder; a version
    published there answers from the next micro-batch on. With ``by_time`` it
    answers only requests sent after its publication, and a dataset without a
    version at a request's time can't answer it.
    """
    store = store or ModelStore(spark, f"{work}/models", history_root=root)
    served = ModelsByTime(store) if by_time else ServedModels(spark, root, store)
    cats1, cats2 = categories_for(spark, root)
    log_dir, reject_dir, answer_dir = f"{work}/prediction_log", f"{work}/rejected", f"{work}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = served.tag(batch.select("request_id", "ts", "endpoint", "body")).withColumn("_v", R.parse(F.col("body")))
        b = b.withColumn("target", target_dataset(F.col("endpoint"), F.col("_v")).cast("int"))
        b, c1 = _with_categories(b, ECOM, cats1, root, "_k1_")
        b, c2 = _with_categories(b, TELCO, cats2, root, "_k2_")
        no_model = F.lit("no model was published yet")
        b = b.withColumn("p1", F.coalesce(field_problems(F.col("_v"), ECOM, c1), F.when(F.col("version1").isNull(), no_model)))
        b = b.withColumn("p2", F.coalesce(field_problems(F.col("_v"), TELCO, c2), F.when(F.col("version2").isNull(), no_model)))
        t = F.col("target")
        ok_t = F.when(t == 1, F.col("p1").isNull()).otherwise(F.col("p2").isNull())
        ok_o = F.when(t == 1, F.col("p2").isNull()).otherwise(F.col("p1").isNull())
        b = b.withColumn("dataset", F.when(ok_t, t).when(ok_o, 3 - t).cast("int"))
        b = b.select(
            "request_id", "ts", "body", "_v", "dataset", (F.col("dataset") != t).alias("fallback"),
            F.when(F.col("dataset") == 1, F.col("version1")).when(F.col("dataset") == 2, F.col("version2")).alias("model_version"),
            F.when(F.col("dataset").isNull(), F.concat(F.lit("invalid for both datasets: "), F.when(t == 1, F.col("p1")).otherwise(F.col("p2")))).alias("reason"),
        ).persist()
        answers = b.where("dataset IS NULL").withColumn("prediction", F.lit(None).cast("int"))
        for dataset, version, model in served.answering(b.where("dataset IS NOT NULL")):
            mine = b.where((F.col("dataset") == dataset) & (F.col("model_version") == version))
            answers = answers.unionByName(predicted(mine, model, SPECS[dataset]))
        answers = answers.drop("_v").withColumn("status", F.when(F.col("dataset").isNull(), "rejected").otherwise("scored")).persist()
        _write_batch(answers.where("status = 'scored'").select(
            "request_id", "ts", "dataset", "model_version", "fallback", "prediction", F.col("body").alias("record")
        ), log_dir, batch_id, "dataset")
        _write_batch(answers.where("status = 'rejected'").select("request_id", "ts", "reason", "body"), reject_dir, batch_id)
        _write_batch(answers.select("request_id", "status", "dataset", "fallback", "model_version", "prediction", "reason"), answer_dir, batch_id)
        answers.unpersist()
        b.unpersist()

    stream = request_stream(spark, source or root, file_glob, max_files)
    _run(stream, handle, f"{work}/checkpoint")
    return read_batches(spark, answer_dir, ANSWERS)


def serve_request_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Serve the request stream end to end with fallback, logging and rejects."""
    return serve(spark, root, new_work_dir(spark, "serve")).drop("model_version")


# ---------------------------------------------------------------- model refresh


def refresh(spark: SparkSession, versions_root: str, work: str, source: str, file_glob: str | None = "score_requests.parquet",
            max_files: int | None = None) -> DataFrame:
    """Tag each request with the newest version published for its dataset by
    its time; the versions table is re-read at every micro-batch, so a newly
    published version is used from the next batch on without a restart."""
    out_dir = f"{work}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = R.key_count(R.parse(F.col("body")))
        asked = batch.select("request_id", "ts", keys.alias("k")).where("k >= 1").select("request_id", "ts", R.route_dataset(F.col("k")).cast("int").alias("dataset"))
        versions = read_table(spark, versions_root, "model_versions").select("dataset", "created", F.col("version").alias("model_version"))
        found = latest_as_of(asked, versions, "dataset", "ts", "created", "model_version")
        _write_batch(found.select("request_id", "dataset", "model_version"), out_dir, batch_id)

    stream = request_stream(spark, source, file_glob, max_files)
    _run(stream, handle, f"{work}/checkpoint")
    return read_batches(spark, out_dir, "request_id bigint, dataset int, model_version int")


def refresh_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag each request with the model version current for its dataset at its time."""
    return refresh(spark, root, new_work_dir(spark, "refresh"), root)


# ---------------------------------------------------------------- running log status


def log_status_stream(spark: SparkSession, source: str, work: str, file_glob: str | None = "prediction_log.parquet", max_files: int | None = None) -> DataFrame:
    """Running count and newest entry of the log, kept in checkpointed state."""
    stream = file_stream(spark, LOG_SCHEMA, source, file_glob, max_files)
    agg = stream.agg(F.count("*").alias("n_records"), F.max(F.struct("ts", "log_id", "prediction")).alias("_m"))
    out_dir = f"{work}/status"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "n_records", F.col("_m.ts").alias("last_ts"), F.col("_m.log_id").alias("last_log_id"), F.col("_m.prediction").alias("last_prediction")
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    done = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch=*")
    latest = done.agg(F.max("batch")).first()[0]
    return done.where(F.col("batch") == latest).select("n_records", "last_ts", "last_log_id", "last_prediction")


def log_status_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Running size and newest entry of the prediction log, kept in stream state."""
    return log_status_stream(spark, root, new_work_dir(spark, "log-status"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

REFRESH_MODEL_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, ts, body FROM score_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) >= 1
), d AS (SELECT request_id, ts, CASE WHEN len(json_keys(body)) <= 13 THEN 2 ELSE 1 END AS dataset FROM r)
SELECT request_id, dataset::INTEGER AS dataset,
       (SELECT max(v.version) FROM model_versions v WHERE v.dataset = d.dataset AND v.created <= d.ts)::INTEGER AS model_version
FROM d
"""

LOG_STATUS_STREAM_SQL = """
SELECT count(*) AS n_records, max(ts) AS last_ts,
       arg_max(log_id, (ts, log_id)) AS last_log_id, arg_max(prediction, (ts, log_id)) AS last_prediction
FROM prediction_log
"""
