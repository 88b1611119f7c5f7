import pytest
from pyspark.sql import functions as F

from churnkit.operators import clean
from churnkit.spec import ECOM

from oracle import assert_same, duck

CASES = [
    (clean.telco_snapshot_latest_job, clean.TELCO_SNAPSHOT_LATEST_SQL),
    (clean.prepare_telco_job, clean.PREPARE_TELCO_SQL),
    (clean.drop_columns_job, clean.DROP_COLUMNS_SQL),
    (clean.encode_label_job, clean.ENCODE_LABEL_SQL),
    (clean.impute_median_job, clean.IMPUTE_MEDIAN_SQL),
    (clean.iqr_bounds_job, clean.IQR_BOUNDS_SQL),
    (clean.stddev_bounds_job, clean.STDDEV_BOUNDS_SQL),
    (clean.filter_outliers_job, clean.FILTER_OUTLIERS_SQL),
    (clean.rows_retained_job, clean.ROWS_RETAINED_SQL),
    (clean.fit_ordinal_job, clean.FIT_ORDINAL_SQL),
    (clean.apply_ordinal_job, clean.APPLY_ORDINAL_SQL),
    (clean.filter_class_job, clean.FILTER_CLASS_SQL),
    (clean.perturb_column_job, clean.PERTURB_COLUMN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_against_sql_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def customers(*rows):
    """Made-up customers that differ only in the given columns."""
    usual = {f.name: {"string": "same", "double": 1.0}.get(f.dataType.simpleString(), 1) for f in ECOM.schema}
    return [tuple((usual | {"CustomerID": i} | row).values()) for i, row in enumerate(rows)]


@pytest.mark.parametrize("known,median", [([7.0, 1.0, 2.0], 2.0), ([1.0, 10.0, 2.0, 3.0], 2.5), ([4.0, 4.0, 9.0, 4.0], 4.0)])
def test_median_fill(spark, known, median):
    df = spark.createDataFrame(customers({"Tenure": None}, *({"Tenure": t} for t in known)), ECOM.schema)
    assert clean.impute_median(df).where("CustomerID = 0").first()["Tenure"] == median


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, 3.0)], "CustomerID long, x double")
    out = {r["CustomerID"]: r["x"] for r in clean.impute_median(df).collect()}
    assert out == {1: 2.0, 2: 1.0, 3: 3.0}


def test_ordinal_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame(customers(*({"Gender": g} for g in ("b", "é", "B", " a", "b"))), ECOM.schema)
    codes = {r["value"]: r["code"] for r in clean.fit_ordinal(df, ["Gender"]).collect()}
    assert codes == {" a": 0, "B": 1, "b": 2, "é": 3}


def test_label_encoding_and_failure(spark):
    df = spark.createDataFrame([("No",), ("Yes",), ("No",)], "Churn string")
    assert [r[0] for r in clean.encode_label(df).collect()] == [0, 1, 0]
    bad = spark.createDataFrame([("yes",)], "Churn string")
    with pytest.raises(Exception):
        clean.encode_label(bad).collect()


def test_unseen_category_fails(spark):
    df = spark.createDataFrame(customers({}, {}), ECOM.schema)
    codes = clean.fit_ordinal(df)
    unseen = df.withColumn("Gender", F.lit("Unknown"))
    with pytest.raises(Exception):
        clean.apply_ordinal(unseen, codes).collect()


def test_iqr_bounds_interpolate(spark):
    df = spark.createDataFrame([(x,) for x in (0, 10, 20, 30, 40, 110)], "tenure long")
    r = clean.iqr_bounds(df).first()
    assert (r["q1"], r["q3"], r["lower"], r["upper"]) == (12.5, 37.5, -25.0, 75.0)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_prepared_tables_against_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(clean.preprocess_job(spark, root), duck(root, clean.PREPROCESS_SQL))
    assert_same(clean.assemble_features_job(spark, root), duck(root, clean.ASSEMBLE_FEATURES_SQL))
    assert_same(clean.select_by_type_job(spark, root), duck(root, clean.SELECT_BY_TYPE_SQL))
