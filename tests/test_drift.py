import math

import pytest
from pyspark.sql import functions as F

from churnkit.functions.stats import chi2_survival, ks_pvalue
from churnkit.operators import drift
from churnkit.operators.clean import TELCO_SNAPSHOT_LATEST_SQL
from churnkit.plans import flows
from churnkit.spec import ECOM, TELCO

from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ks_statistic_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = drift.drift_numeric_job(spark, root).select("field", "n_reference", "n_target", "statistic")
    assert_same(got, duck(root, drift.DRIFT_NUMERIC_STAT_SQL))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_chi2_statistic_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = drift.drift_categorical_job(spark, root).select("field", "k", "statistic")
    assert_same(got, duck(root, drift.DRIFT_CATEGORICAL_STAT_SQL))


@pytest.mark.parametrize("job,sql", [(drift.double_histogram_job, drift.DOUBLE_HISTOGRAM_SQL), (drift.distribution_difference_job, drift.DISTRIBUTION_DIFFERENCE_SQL)])
def test_views_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01, sql))


def test_chi2_pvalues_match_published_tables():
    # Critical values at 5% for 1, 2 and 10 degrees of freedom.
    assert math.isclose(chi2_survival(3.841459, 1), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_survival(5.991465, 2), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_survival(18.307038, 10), 0.05, abs_tol=1e-6)
    assert chi2_survival(0.0, 3) == 1.0


def test_ks_pvalue_series_and_small_lambda(spark):
    df = spark.createDataFrame([(0.0, 100, 100), (0.05, 1000, 1000), (0.1358, 10**6, 10**6), (0.2, 200, 300), (0.5, 50, 50)], "d double, n long, m long")
    got = [r[0] for r in df.select(ks_pvalue(F.col("d"), F.col("n"), F.col("m"))).collect()]

    def reference(d, n, m):
        lam2 = n * m / (n + m) * d * d
        if d == 0:
            return 1.0
        return min(1.0, max(0.0, 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam2) for j in range(1, 10000))))

    for (d, n, m), p in zip([(0.0, 100, 100), (0.05, 1000, 1000), (0.1358, 10**6, 10**6), (0.2, 200, 300), (0.5, 50, 50)], got):
        assert math.isclose(p, reference(d, n, m), abs_tol=1e-9)


def test_report_and_sketch(spark, sf01):
    rep = {r["field"]: r for r in drift.drift_report_job(spark, sf01).collect()}
    assert rep["Gender"]["test"] == "chi2" and rep["Tenure"]["test"] == "ks"
    for r in rep.values():
        if r["p_value"] is not None:
            assert r["alert"] == (r["p_value"] < 0.15)
    exact = {r["field"]: r["statistic"] for r in drift.drift_numeric_job(spark, sf01).collect()}
    sketch = {r["field"]: r for r in drift.drift_numeric_sketch_job(spark, sf01).collect()}
    for f, d in exact.items():
        assert abs(sketch[f]["statistic"] - d) <= 0.02


def test_no_self_drift(spark, sf01):
    s = drift.typed_sides(drift.read_log(spark, sf01)).where("side = 'reference'")
    both = s.unionByName(s.withColumn("side", F.lit("target")))
    ks = drift.ks_test(drift.long_numeric(both, ["Tenure", "CashbackAmount"]))
    assert all(r["statistic"] == 0.0 and r["p_value"] == 1.0 for r in ks.collect())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ks_with_pvalues_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(drift.drift_numeric_job(spark, root), duck(root, drift.DRIFT_NUMERIC_SQL))


def test_telco_drift_covers_every_feature(spark, sf01):
    found = {r["field"]: r for r in flows.drift_by_dataset_job(spark, sf01).collect()}
    assert set(found) == set(TELCO.feature_columns)
    log = duck(sf01, """
        WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, log_id) AS rn FROM prediction_log) WHERE rn = 1)
        SELECT json_extract_string(record, '$.gender') AS v, count(*)::BIGINT AS n FROM f
        WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND len(json_keys(record)) <= 13 AND json_type(record, '$.gender') = 'VARCHAR' GROUP BY v""")
    customers = duck(sf01, f"SELECT gender AS v, count(*)::BIGINT AS n FROM ({TELCO_SNAPSHOT_LATEST_SQL}) GROUP BY v")
    table = log.merge(customers, "outer", "v").fillna(0)[["n_x", "n_y"]].to_numpy()
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    assert math.isclose(found["gender"]["statistic"], ((table - expected) ** 2 / expected).sum(), rel_tol=1e-9)


def test_log_drift_has_a_row_per_feature_and_prediction(spark, sf001):
    found = {r["column"]: r for r in flows.check_log_drift_job(spark, sf001).collect()}
    assert set(found) == {*ECOM.feature_columns, "prediction"}
    assert all(r["test"] == ("chi2" if c in ECOM.string_features else "ks") for c, r in found.items())
