import datetime as dt

from pyspark.sql import functions as F

from churnkit.operators.requests import categories_for, field_problems, read_requests
from churnkit.functions import records as R
from churnkit.plans.asof import latest_as_of
from churnkit.spec import ECOM
from churnkit.streaming import scoring


def _split_source(spark, root, folder):
    reqs = read_requests(spark, root)
    reqs.where(F.col("request_id") % 2 == 0).coalesce(1).write.parquet(f"{folder}/a")
    reqs.where(F.col("request_id") % 2 == 1).coalesce(1).write.parquet(f"{folder}/b")


def test_stream_equals_batch_validation(spark, sf001, tmp_path):
    out = scoring.score_stream(spark, sf001, str(tmp_path / "work"))
    cats1, _ = categories_for(spark, sf001)
    batch = read_requests(spark, sf001).dropDuplicates(["request_id"]).select(
        "request_id", field_problems(R.parse(F.col("body")), ECOM, cats1).isNull().alias("valid")
    )
    got = {r["request_id"]: r["valid"] for r in out.collect()}
    want = {r["request_id"]: r["valid"] for r in batch.collect()}
    assert got == want
    assert out.where("valid AND churn IS NULL").count() == 0


def test_restart_repeats_no_request(spark, sf001, tmp_path):
    # The requests are split over two folders of files, read one file per batch.
    src = tmp_path / "src"
    _split_source(spark, sf001, str(src))
    work = str(tmp_path / "serve")
    first = scoring.serve(spark, sf001, work, source=f"{src}/*", file_glob="*.parquet", max_files=1)
    n = first.count()
    again = scoring.serve(spark, sf001, work, source=f"{src}/*", file_glob="*.parquet", max_files=1)
    assert again.count() == n == again.select("request_id").distinct().count()
    assert n == read_requests(spark, sf001).select("request_id").distinct().count()
    assert again.where("status = 'rejected' AND reason IS NULL").count() == 0
    assert again.where("status = 'scored' AND prediction IS NULL").count() == 0
    log = scoring.read_batches(spark, f"{work}/prediction_log", "request_id bigint")
    scored = again.where("status = 'scored'").count()
    assert log.count() == log.select("request_id").distinct().count() == scored
    rejected = scoring.read_batches(spark, f"{work}/rejected", "request_id bigint")
    assert rejected.count() == again.where("status = 'rejected'").count()


def test_table_of_interleaved_part_files_loses_no_request(spark, sf001, tmp_path):
    """Four part files whose times interleave, one per micro-batch, with retries across batches."""
    reqs = read_requests(spark, sf001)
    parts = reqs.withColumn("part", F.col("request_id") % 4)
    retries = reqs.where("request_id % 50 = 0").withColumn("part", (F.col("request_id") + 1) % 4)
    parts.unionByName(retries).repartition(4, "part").drop("part").write.parquet(f"{tmp_path}/score_requests.parquet")
    want = {r.request_id for r in reqs.select("request_id").distinct().collect()}
    for _ in range(2):  # the second run restarts from the checkpoint
        out = scoring.score_stream(spark, sf001, f"{tmp_path}/work", source=str(tmp_path), max_files=1)
        got = [r.request_id for r in out.select("request_id").collect()]
        assert len(got) == len(want) and set(got) == want


def test_log_stored_as_a_folder_is_appended_once(spark, sf001, tmp_path):
    from churnkit.sources import prediction_log

    log = prediction_log.read_log(spark, sf001)
    log.repartition(3).write.parquet(f"{tmp_path}/prediction_log.parquet")
    prediction_log.append_stream(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/at", max_files=1, file_glob="prediction_log.parquet")
    got = [r.request_id for r in prediction_log.read_appended(spark, f"{tmp_path}/table").select("request_id").collect()]
    assert sorted(got) == sorted(r.request_id for r in log.select("request_id").distinct().collect())


def test_version_as_of_request_time(spark):
    t = dt.datetime
    versions = spark.createDataFrame([(1, t(2026, 1, 1), 3), (1, t(2026, 3, 1), 8), (2, t(2026, 2, 1), 5)], "dataset int, created timestamp, version int")
    df = spark.createDataFrame([(1, t(2025, 12, 1)), (1, t(2026, 2, 1)), (1, t(2026, 4, 1)), (2, t(2026, 1, 15))], "dataset int, ts timestamp")
    got = {(r["dataset"], r["ts"]): r["version"] for r in latest_as_of(df, versions, "dataset", "ts", "created", "version").collect()}
    assert [got[tuple(r)] for r in df.collect()] == [None, 3, 8, None]


def test_running_log_status_matches_batch(spark, sf001, tmp_path):
    from churnkit.sources.prediction_log import log_status_job

    out = scoring.log_status_stream(spark, sf001, str(tmp_path / "status")).first()
    want = log_status_job(spark, sf001).first()
    assert out == want


def test_refresh_picks_up_a_new_version(spark, sf001, tmp_path):
    import shutil

    from churnkit.spec import read_table

    versions_root = tmp_path / "versions"
    versions_root.mkdir()
    shutil.copyfile(f"{sf001}/model_versions.parquet", versions_root / "model_versions.parquet")
    src = tmp_path / "src"
    reqs = read_requests(spark, sf001)
    reqs.where(F.col("request_id") % 2 == 0).coalesce(1).write.parquet(f"{src}/a")
    work = str(tmp_path / "refresh")
    first = scoring.refresh(spark, str(versions_root), work, f"{src}/*", file_glob="*.parquet", max_files=1)
    before = {r["request_id"]: r["model_version"] for r in first.collect()}
    # Publish a newer version for dataset 1, dated before every request.
    versions = read_table(spark, str(versions_root), "model_versions")
    top = versions.agg(F.max("version")).first()[0]
    extra = versions.where(F.col("version") == top).withColumn("version", F.lit(top + 1)).withColumn("dataset", F.lit(1)).withColumn(
        "created", F.lit(dt.datetime(2000, 1, 1))
    )
    updated = versions.unionByName(extra).toPandas()
    updated.to_parquet(versions_root / "model_versions.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    reqs.where(F.col("request_id") % 2 == 1).coalesce(1).write.parquet(f"{src}/b")
    second = scoring.refresh(spark, str(versions_root), work, f"{src}/*", file_glob="*.parquet", max_files=1)
    after = {r["request_id"]: (r["dataset"], r["model_version"]) for r in second.collect()}
    new_rows = {k: v for k, v in after.items() if k not in before}
    assert new_rows and all(v == top + 1 for d, v in new_rows.values() if d == 1)
    assert all(after[k][1] == v for k, v in before.items())


def test_each_request_is_checked_once(spark, sf001, tmp_path, monkeypatch):
    checked, problems = spark.sparkContext.accumulator(0), scoring.field_problems

    @F.udf("string")
    def noted(problem):
        checked.add(1)
        return problem

    monkeypatch.setattr(scoring, "field_problems", lambda *args: noted(problems(*args)))
    assert scoring.score_stream(spark, sf001, str(tmp_path)).count() == checked.value
