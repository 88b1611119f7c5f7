import pytest
from pyspark.sql import functions as F

from churnkit.operators import requests
from churnkit.sources import prediction_log as plog


def _drop_reason(df):
    return df.drop("reason") if "reason" in df.columns else df


def test_rejections_have_reasons(spark, sf01):
    out = requests.fallback_or_reject_job(spark, sf01)
    assert out.where("rejected AND reason IS NULL").count() == 0
    assert out.where("NOT rejected AND reason IS NOT NULL").count() == 0


def test_health_check_style_bodies_are_rejected(spark):
    # Made-up request bodies for the test.
    rows = [(1, None, "/predict", None, '{"test": 1}'), (2, None, "/predict", None, "{"), (3, None, "/predict", None, "[]")]
    df = spark.createDataFrame(rows, requests.REQUESTS_SCHEMA)
    cats = {c: ["x"] for c in ["PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus"]}
    cats2 = {c: ["Yes", "No"] for c in ["gender", "SeniorCitizen", "Partner", "PhoneService", "StreamingTV", "InternetService", "PaperlessBilling"]}
    out = {r["request_id"]: r for r in requests.with_validity(df, cats, cats2).collect()}
    assert all(r["rejected"] for r in out.values())
    assert out[1]["target"] == 2 and out[2]["target"] == 1


def test_records_round_trip(spark, sf01):
    parsed = requests.parse_records_job(spark, sf01)
    cols = [c for c in parsed.columns if c != "request_id"]
    back = requests.to_records(parsed, cols).select(F.col("body"))
    again = requests.parse_records(back.withColumn("request_id", F.lit(0).cast("long")))
    assert sorted(map(tuple, parsed.select(*cols).collect()), key=str) == sorted(map(tuple, again.select(*cols).collect()), key=str)


def test_scan_log_exposes_fields(spark, sf01):
    out = plog.scan_prediction_log_job(spark, sf01)
    assert "log_id" not in out.columns
    got = {r["request_id"]: r for r in out.where("n_fields > 13").limit(5).collect()}
    for r in got.values():
        assert r["n_fields"] == len(r["fields"])
        assert "Gender" in r["fields"]


def test_append_is_idempotent_across_replays(spark, sf01, tmp_path):
    log = plog.read_log(spark, sf01)
    table = str(tmp_path / "table")
    halves = log.randomSplit([0.5, 0.5], seed=7)
    plog.append_batch(table, halves[0], 0)
    plog.append_batch(table, halves[1], 1)
    plog.append_batch(table, halves[1], 1)
    out = plog.read_appended(spark, table)
    assert out.count() == out.select("request_id").distinct().count()
    assert out.select("request_id").distinct().count() == log.select("request_id").distinct().count()


def test_join_checked_categories_agree_with_inlined(spark, sf01):
    from churnkit.spec import ECOM, TELCO, read_table

    reqs = requests.distinct_requests(requests.read_requests(spark, sf01))
    c1, c2 = requests.categories_for(spark, sf01)
    inline = requests.with_validity(reqs, c1, c2).select("request_id", "dataset", "rejected")
    joined = requests.with_validity(reqs, None, None, read_table(spark, sf01, ECOM.table), read_table(spark, sf01, TELCO.table)).select(
        "request_id", "dataset", "rejected"
    )
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
