import json
import math
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from churnkit.operators import clean, drift, profile
from churnkit.spec import ECOM

from oracle import assert_same, duck

CASES = [
    (profile.table_info_job, profile.TABLE_INFO_SQL),
    (profile.key_uniqueness_job, profile.KEY_UNIQUENESS_SQL),
    (profile.value_counts_job, profile.VALUE_COUNTS_SQL),
    (profile.class_distribution_job, profile.CLASS_DISTRIBUTION_SQL),
    (profile.missing_values_job, profile.MISSING_VALUES_SQL),
    (profile.null_patterns_job, profile.NULL_PATTERNS_SQL),
    (profile.describe_numeric_job, profile.DESCRIBE_NUMERIC_SQL),
    (profile.describe_categorical_job, profile.DESCRIBE_CATEGORICAL_SQL),
    (profile.corr_to_target_job, profile.CORR_TO_TARGET_SQL),
    (profile.corr_matrix_job, profile.CORR_MATRIX_SQL),
    (profile.select_correlated_job, profile.SELECT_CORRELATED_SQL),
    (profile.numeric_but_categorical_job, profile.NUMERIC_BUT_CATEGORICAL_SQL),
    (profile.histogram_by_class_job, profile.HISTOGRAM_BY_CLASS_SQL),
    (profile.density_by_class_job, profile.DENSITY_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def test_describe_matches_pandas(spark, sf01):
    pdf = pd.read_parquet(f"{sf01}/ecom_customers.parquet")
    got = {r["column"]: r for r in profile.describe_numeric_job(spark, sf01).collect()}
    for c in ["Tenure", "CashbackAmount", "CityTier"]:
        s = pdf[c].astype("float64").dropna()
        assert got[c]["count"] == len(s)
        assert math.isclose(got[c]["mean"], s.mean(), rel_tol=1e-9)
        assert math.isclose(got[c]["std"], s.std(), rel_tol=1e-9)
        assert math.isclose(got[c]["q25"], s.quantile(0.25), rel_tol=1e-12)
        assert math.isclose(got[c]["q75"], s.quantile(0.75), rel_tol=1e-12)


def test_corr_skips_incomplete_pairs_and_constants(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5.0, 0), (2, 2.0, 5.0, 0), (3, None, 5.0, 1), (4, 4.0, 5.0, 1), (5, 5.0, 5.0, 1)] * 3,
        "CustomerID long, x double, k double, Churn long",
    )
    got = {r["column"]: r for r in profile.corr_to_target(df).collect()}
    p = pd.DataFrame({"x": [1, 2, None, 4, 5] * 3, "y": [0, 0, 1, 1, 1] * 3})
    assert math.isclose(got["x"]["r"], p["x"].corr(p["y"]), rel_tol=1e-9)
    assert got["k"]["r"] is None
    small = spark.createDataFrame([(1, 1.0, 0)], "CustomerID long, x double, Churn long")
    assert profile.corr_to_target(small).count() == 0


def test_distributions_cover_every_bin(spark, sf01):
    out = profile.column_distributions_job(spark, sf01)
    numeric = out.where("lo IS NOT NULL").groupBy("column").count().collect()
    assert numeric and all(r["count"] == 10 for r in numeric)
    total = {r["column"]: r["s"] for r in out.groupBy("column").agg({"n": "sum"}).withColumnRenamed("sum(n)", "s").collect()}
    pdf = pd.read_parquet(f"{sf01}/ecom_customers.parquet")
    for c, s in total.items():
        assert s == pdf[c].notna().sum()


def test_profile_and_explore_shapes(spark, sf01):
    prof = profile.profile_job(spark, sf01).collect()
    assert len(prof) == len(ECOM.columns)
    g = {r["column"]: r for r in prof}
    assert len(g["PreferredPaymentMode"]["frequent"]) == 5 and g["Gender"]["mean"] is None
    ex = {r["column"]: r for r in profile.explore_customers_job(spark, sf01).collect()}
    assert ex["Churn"]["corr_churn"] == 1.0
    assert ex["Tenure"]["n_non_null"] < ex["Tenure"]["n_rows"]
    assert ex["CityTier"]["top"] in {"1", "2", "3"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_column_distributions_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(profile.column_distributions_job(spark, root), duck(root, profile.COLUMN_DISTRIBUTIONS_SQL))


def test_export_against_sql(spark, sf01):
    from churnkit.sources import files

    assert_same(files.export_dataset_csv_job(spark, sf01), duck(sf01, files.EXPORT_DATASET_CSV_SQL))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_describe_by_class_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(profile.describe_by_class_job(spark, root), duck(root, profile.DESCRIBE_BY_CLASS_SQL))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_full_profiles_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(profile.profile_job(spark, root), duck(root, profile.PROFILE_SQL))
    assert_same(profile.explore_customers_job(spark, root), duck(root, profile.EXPLORE_CUSTOMERS_SQL))


def test_values_on_an_edge_follow_the_returned_edges(spark):
    rows = [(0, float(v)) for v in range(47)]
    bins = profile.histogram_by_class(spark.createDataFrame(rows, "Churn int, Tenure double"), bins=30).where("view = 'own'").collect()
    for b in bins:
        inside = [v for _, v in rows if b["lo"] <= v and (v < b["hi"] or b["bin"] == 29)]
        assert b["n"] == len(inside), b


def test_correlation_of_large_values_with_a_small_spread(spark):
    x = [1e8 + 0.1 * i for i in range(20)]
    y = [1e8 - 0.1 * i + 0.05 * (i % 3) for i in range(20)]
    got = {(r["a"], r["b"]): r["r"] for r in profile.corr_matrix(spark.createDataFrame(list(zip(x, y)), "x double, y double")).collect()}
    assert got["x", "y"] == pytest.approx(pd.Series(x).corr(pd.Series(y)), abs=1e-6)


def test_approximate_profile_stays_within_its_errors(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/prediction_log.parquet").select("record").collect()
    bodies = [b for b in map(parsed, (r["record"] for r in rows)) if isinstance(b, dict) and len(b) > 13]
    for r in drift.approx_profile_job(spark, sf01).collect():
        kind = ECOM.schema[r["field"]].dataType.simpleString()
        fits = {"string": str, "bigint": int, "double": (int, float)}[kind]
        values = sorted(b[r["field"]] for b in bodies if isinstance(b.get(r["field"]), fits))
        assert (r["n"], r["n_null"]) == (len(bodies), len(bodies) - len(values))
        assert abs(r["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))
        for share, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            if kind == "string":
                assert q is None
            else:
                assert bisect_left(values, q) - 0.01 * len(values) <= share * len(values) <= bisect_right(values, q) + 0.01 * len(values)


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_approximate_median_fill_is_near_the_exact_rank(spark, sf01):
    table = spark.read.parquet(f"{sf01}/ecom_customers.parquet").toPandas()
    for r in clean.impute_median_approx_job(spark, sf01).collect():
        values = sorted(table[r["column"]].dropna())
        assert (r["n_missing"], r["n_present"]) == (len(table) - len(values), len(values))
        assert bisect_left(values, r["fill_value"]) - 0.001 * len(values) - 1 <= len(values) / 2 <= bisect_right(values, r["fill_value"]) + 0.001 * len(values) + 1
