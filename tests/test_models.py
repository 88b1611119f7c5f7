import hashlib
import math

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from churnkit.operators import models
from churnkit.operators.stages import Preparation
from churnkit.plans import flows
from churnkit.spec import ECOM, TELCO, read_table


def test_reloaded_model_predicts_the_same(spark, sf001):
    out = models.persist_model_job(spark, sf001)
    assert out.count() == read_table(spark, sf001, ECOM.table).count()
    assert out.where("NOT same").count() == 0


def test_importances_sum_to_one(spark, sf001):
    rows = models.feature_importances_job(spark, sf001).collect()
    assert len(rows) == 18
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, 19))


def test_split_counts_cover_all_internal_nodes(spark, sf001, tmp_path):
    from pyspark.ml.classification import GBTClassifier

    model, _ = models.fit_pipeline(spark, sf001, GBTClassifier(maxIter=10, maxDepth=3, seed=42), fit_on="all")
    gbt = model.stages[-1]
    counts = models.split_counts(gbt, ECOM.feature_columns, spark, str(tmp_path / "gbt"))
    internal = sum((t.numNodes - 1) // 2 for t in gbt.trees)
    assert counts.agg(F.sum("n_splits")).first()[0] == internal


def test_planted_label_is_learnt(spark, sf01):
    raw = read_table(spark, sf01, ECOM.table)
    planted = raw.withColumn("Churn", ((F.col("CityTier") == 3) & (F.col("Complain") == 1)).cast("long"))
    prep = Preparation.for_spec(ECOM).fit(planted)
    data = prep.transform(planted)
    model = DecisionTreeClassifier(maxDepth=5, seed=42).fit(data)
    acc = models.scores(model.transform(data), ("accuracy",))["accuracy"]
    assert acc > 0.99


def test_score_table_ignores_the_label(spark, sf001):
    model, _ = models.fit_pipeline(spark, sf001, DecisionTreeClassifier(maxDepth=5, seed=42), fit_on="train")
    rows = read_table(spark, sf001, ECOM.table)
    a = {r["CustomerID"]: r["prediction"] for r in models.predict(model, rows).collect()}
    b = {r["CustomerID"]: r["prediction"] for r in models.predict(model, rows.drop("Churn")).collect()}
    assert a == b and set(a.values()) <= {0, 1}


def test_cross_validation_marks_one_best(spark, sf001):
    data, _ = models.prepared_training_rows(spark, sf001, cv=2)
    axes = [("max_depth", "maxDepth", [3, 5]), ("min_samples_leaf", "minInstancesPerNode", [1])]
    results = models.cross_validate(data, "DecisionTreeClassifier", axes, 2, models.SCORERS, parallelism=2)
    assert len(results) == 2
    for r in results:
        for s in models.SCORERS:
            assert all(0.0 <= x <= 1.0 for x in r["fold_scores"][s])
    data.unpersist()


def test_evaluation_rows_add_up(spark, sf001):
    rows = {r["split"]: r for r in flows.evaluate_promoted_model_job(spark, sf001).collect()}
    assert set(rows) == {"train", "test", "all"}
    for r in rows.values():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["n"]
    assert rows["all"]["n"] == rows["train"]["n"] + rows["test"]["n"]


def test_drift_sensitivity_flags_the_perturbed_feature(spark, sf001):
    rows = {r["column"]: r for r in flows.drift_sensitivity_job(spark, sf001).collect()}
    assert rows["Gender"]["test"] == "chi2" and rows["prediction"]["test"] == "ks"
    assert rows["Gender"]["category"] == "DRIFT"


def test_balanced_training_sizes(spark, sf001):
    import math

    raw = read_table(spark, sf001, ECOM.table)
    m = min(r["count"] for r in raw.groupBy("Churn").count().collect())
    k = math.floor(m * 4 / 5)
    data, _ = models.prepared_training_rows(spark, sf001, cv=2, balance=True)
    n_train, n_test = models.split_sizes(data)
    assert (n_train, n_test) == (2 * k, 2 * (m - k) + 1)
    folds = {(r["Churn"], r["fold"]): r["count"] for r in data.where("split = 'train'").groupBy("Churn", "fold").count().collect()}
    for label in (0, 1):
        assert abs(folds[(label, 0)] - folds[(label, 1)]) <= 1
    data.unpersist()


def test_train_and_promote_records_three_runs(spark, sf001):
    out = flows.train_and_promote_job(spark, sf001).collect()
    assert sorted(r["estimator"] for r in out) == sorted(models.SCORERS)
    assert len({r["run_id"] for r in out}) == 3 and all(len(r["run_id"]) == 32 for r in out)
    n = read_table(spark, sf001, ECOM.table).count()
    assert all(r["n_test"] == math.ceil(n / 5) and r["n_train"] == n - r["n_test"] for r in out)
    assert all(0.0 <= r["test_accuracy"] <= 1.0 and 0.0 <= r["test_balanced_accuracy"] <= 1.0 for r in out)


def test_telco_flow_trains_on_the_latest_snapshots(spark, sf001):
    out = flows.train_and_promote_telco_job(spark, sf001).collect()
    assert sorted(r["estimator"] for r in out) == sorted(models.SCORERS)
    n = read_table(spark, sf001, TELCO.table).select("customerID").distinct().count()
    assert all(r["n_test"] == math.ceil(n / 5) and r["n_train"] == n - r["n_test"] for r in out)
    assert all(0.0 <= r["test_accuracy"] <= 1.0 and 0.0 <= r["test_balanced_accuracy"] <= 1.0 for r in out)


def test_grid_search_marks_the_best_point(spark, sf001):
    rows = models.grid_search_job(spark, sf001).collect()
    depths, leaves = (3, 5, 7, 10, 20, 30), (1, 3, 5)
    order = {f"depth={d},leaf={leaf}": i for i, (d, leaf) in enumerate((d, leaf) for d in depths for leaf in leaves)}
    assert sorted(r["point"] for r in rows) == sorted(order)
    assert all(r["mean_score"] == sum(r["fold_scores"]) / 2 for r in rows)
    best = min(rows, key=lambda r: (-r["mean_score"], order[r["point"]]))
    assert [r["point"] for r in rows if r["is_best"]] == [best["point"]]


@pytest.mark.parametrize("job", [models.train_decision_tree_job, models.train_random_forest_job])
def test_tuned_models_report_their_test_rows(spark, sf001, job):
    (row,) = job(spark, sf001).collect()
    n = read_table(spark, sf001, ECOM.table).count()
    assert (row["n_train"], row["n_test"]) == (n - math.ceil(n / 5), math.ceil(n / 5))
    assert {a[0] for a in models.FAMILIES[row["family"]][1]} == set(row["best_params"])
    assert 0.0 <= row["test_balanced_accuracy"] <= 1.0 and row["test_accuracy"] > 0.5


def test_record_run_appends_a_complete_row(spark, sf001):
    rows = flows.record_run_job(spark, sf001).collect()
    assert len(rows) == 1
    r = rows[0]
    assert len(r["run_id"]) == 32 and r["run_id"] == r["run_id"].lower()
    assert r["run_name"] == "classifier DecisionTreeClassifier, estimator accuracy"
    assert {"classifier", "estimator", "dataset", "cv", "test_size", "balance", "max_depth", "min_samples_leaf"} <= set(r["params"])
    assert r["params"]["balance"] == "False" and r["params"]["dataset"] == "1"
    assert 0 <= r["metrics"]["test_accuracy_score"] <= 1 and r["metrics"]["duration"] > 0
    assert (r["status"], r["lifecycle_stage"]) == ("FINISHED", "active")
    past = {x["run_id"] for x in read_table(spark, sf001, "experiment_runs").select("run_id").collect()}
    assert r["run_id"] not in past


def test_experiment_sweep_covers_the_grid(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "BOOSTING_ROUNDS", 10)
    out = flows.experiment_sweep_short_job(spark, sf001).collect()  # the full grids have a test of their own
    assert len(out) == 18 and len({r["run_id"] for r in out}) == 18
    keys = {(r["classifier"], r["estimator"], r["balance"]) for r in out}
    assert len(keys) == 18
    raw = read_table(spark, sf001, ECOM.table)
    n = raw.count()
    m = min(r["count"] for r in raw.groupBy("Churn").count().collect())
    k = math.floor(m * 4 / 5)
    for r in out:
        if r["balance"]:
            assert (r["n_train"], r["n_test"]) == (2 * k, 2 * (m - k) + 1)
        else:
            assert (r["n_train"], r["n_test"]) == (n - math.ceil(n / 5), math.ceil(n / 5))
        assert 0.0 <= r["test_accuracy"] <= 1.0


def test_experiment_sweep_tunes_over_the_full_grids(spark, sf001, monkeypatch):
    """Looks only at the grid points that each family is to be tuned over; fits nothing."""
    tuned = []
    monkeypatch.setattr(models, "SCORERS", ())
    monkeypatch.setattr(models, "prepared_training_rows", lambda *_, **__: (spark.createDataFrame([], "split string"), None))
    monkeypatch.setattr(models, "cross_validate", lambda data, family, axes, *_: tuned.append((family, len(models.grid_points(axes)))))
    monkeypatch.setattr(flows, "promote_best", lambda *_: (None, None))
    monkeypatch.setattr(flows, "evaluate_on_splits", lambda *_: spark.range(1))
    flows.experiment_sweep_job(spark, sf001)
    assert sorted(tuned) == sorted([("DecisionTreeClassifier", 18), ("RandomForestClassifier", 180), ("GBTClassifier", 70)] * 2)


def test_reference_sample_is_the_first_rows_by_id(spark, sf01):
    rows = sorted(flows.reference_sample_job(spark, sf01).collect(), key=lambda r: r["position"])
    ids = sorted(r["CustomerID"] for r in read_table(spark, sf01, ECOM.table).select("CustomerID").collect())[:300]
    assert [(r["position"], r["CustomerID"]) for r in rows] == list(enumerate(ids))
    assert all(len(r["features"]) == 18 and None not in r["features"] and r["prediction"] in (0, 1) for r in rows)


def test_calibration_equals_brute_force(spark):
    rows = [(i % 170, (i % 170) % 3 % 2, [0.1, 0.25, 0.25, 0.9][(i % 170) % 4]) for i in range(203)]
    order = lambda r: (r[2], int(hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:15], 16))
    want = {}
    for at, r in enumerate(sorted(rows, key=order)):
        want.setdefault(10 * at // len(rows) + 1, []).append(r)
    found = {r["decile"]: r for r in flows.calibration(spark.createDataFrame(rows, "CustomerID long, Churn long, probability double"), "CustomerID", "Churn").collect()}
    assert set(found) == set(want)
    for decile, members in want.items():
        r, churned = found[decile], sum(m[1] for m in members)
        assert (r["n_rows"], r["churned"]) == (len(members), churned)
        assert (r["observed_rate"], r["mean_predicted"]) == pytest.approx((churned / len(members), sum(m[2] for m in members) / len(members)))


def test_calibration_covers_the_test_rows(spark, sf001):
    rows = sorted(flows.calibration_by_decile_job(spark, sf001).collect(), key=lambda r: r["decile"])
    assert sum(r["n_rows"] for r in rows) == math.ceil(read_table(spark, sf001, ECOM.table).count() / 5)
    assert [r["mean_predicted"] for r in rows] == pytest.approx(sorted(r["mean_predicted"] for r in rows))


def test_rows_for_fits_are_shared_by_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert models.sized(spark.range(0, 20_000 * cores, 1, 1)).rdd.getNumPartitions() == cores
    assert models.sized(spark.range(0, 200_000 * cores, 1, 1)).rdd.getNumPartitions() == 2 * cores
    assert models.sized(spark.range(0, 5_000, 1, 4)).rdd.getNumPartitions() == 1


def test_rows_for_fits_are_shared_equally(spark):
    uneven = spark.range(0, 30_000, 1, 1).union(spark.range(0, 1_000, 1, 40))
    sizes = [r["count"] for r in models.sized(uneven).groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 1.1 * min(sizes)
