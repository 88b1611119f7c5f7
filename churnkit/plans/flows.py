"""Whole jobs: train, record, promote, evaluate, and check drift.

Each flow is a short driver program over distributed steps: the split is
materialised once, every fit is an MLlib job, runs and versions are appended
to Parquet tables, and only fitted statistics and metrics reach the driver.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import seeded_hash
from churnkit.operators import drift, models
from churnkit.operators.clean import training_rows
from churnkit.operators.runs import ModelStore, best_runs, saved_model
from churnkit.operators.split import head, train_test_split
from churnkit.operators.stages import Preparation
from churnkit.plans.ranking import exclusive_offsets, expand_counts
from churnkit.session import keep, new_work_dir
from churnkit.sources.prediction_log import logged_features, read_log
from churnkit.spec import ECOM, TELCO, DatasetSpec

RUN_COLUMNS = "classifier string, estimator string, balance boolean, run_id string, n_train bigint, n_test bigint, test_accuracy double, test_balanced_accuracy double"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_experiments(spark: SparkSession, root: str, store: ModelStore, families: list[str], scorers=models.SCORERS,
                    balances=(False,), grids: dict | None = None, cv: int = 2, test_size: float = 0.2, spec: DatasetSpec = ECOM) -> list[dict]:
    """Tuned runs for every family x balance x scorer on one dataset, each recorded.

    All runs with the same ``balance`` share one cached split, on which the
    families are tuned side by side. Each family's grid is scored once with every
    scorer; the best point per scorer is fitted on the training rows (once per
    distinct point), saved with its preparation, and appended to the runs table
    with its parameters and test metrics.
    """
    out = []
    for balance in balances:
        data, prep = models.prepared_training_rows(spark, root, spec, cv=cv, balance=balance)
        try:
            n_train, n_test = models.split_sizes(data)
            with ThreadPool(len(families)) as pool:
                tuned = pool.map(lambda family: _tuned(data, family, (grids or {}).get(family), cv, scorers), families)
            for run in itertools.chain(*tuned):
                run_id = store.new_run_id()
                uri = store.model_dir(run_id)
                PipelineModel(stages=[prep, run["model"]]).write().save(uri)
                params = {"classifier": run["family"], "estimator": run["scorer"], "dataset": str(spec.number), "cv": str(cv), "test_size": str(test_size),
                          "balance": str(balance)} | {k: str(v) for k, v in run["point"].items()}
                end = _now()
                store.append_run({
                    "run_id": run_id, "run_name": f"classifier {run['family']}, estimator {run['scorer']}", "experiment": "churn-training",
                    "status": "FINISHED", "lifecycle_stage": "active", "params": params, "metrics": run["metrics"],
                    "start_time": end - dt.timedelta(seconds=run["metrics"]["duration"]), "end_time": end, "model_uri": uri,
                })
                out.append({"classifier": run["family"], "estimator": run["scorer"], "balance": balance, "run_id": run_id, "n_train": n_train, "n_test": n_test,
                            "test_accuracy": run["metrics"]["test_accuracy_score"], "test_balanced_accuracy": run["metrics"]["test_balanced_accuracy_score"]})
        finally:
            data.unpersist()
    return out


def _tuned(data: DataFrame, family: str, axes: list | None, cv: int, scorers) -> list[dict]:
    """The best point of a family's grid by each scorer, fitted and measured."""
    axes = axes or models.FAMILIES[family][1]
    started = time.time()
    results = models.cross_validate(data, family, axes, cv, scorers)
    tuning = (time.time() - started) / max(1, len(scorers))
    out, fitted = [], {}
    for scorer in scorers:
        started = time.time()
        point = models.best_point(results, scorer)["point"]
        key = models.point_label(point)
        if key not in fitted:
            model = models.fit_point(data, family, axes, point)
            train = models.scores(model.transform(data.where("split = 'train'")), ("accuracy",))
            fitted[key] = model, models.test_scores(model, data), train["accuracy"]
        model, test, train_accuracy = fitted[key]
        metrics = {"test_accuracy_score": float(test["accuracy"]), "test_balanced_accuracy_score": float(test["balanced_accuracy"]),
                   "training_accuracy_score": float(train_accuracy), "duration": max(tuning + time.time() - started, 1e-3)}
        out.append({"family": family, "scorer": scorer, "point": point, "model": model, "metrics": metrics})
    return out


#: Other names that recorded runs use for a family or a tuned value.
RUN_NAMES = {"XGBClassifier": "GBTClassifier", "eta": "learning_rate"}


def refit(spark: SparkSession, root: str, params: dict[str, str]) -> PipelineModel:
    """The preparation and classifier of a recorded run, fitted anew with the values it was tuned to.

    Values that the run did not record keep the family's defaults; a run without
    a family counts as a decision tree.
    """
    named = {RUN_NAMES.get(k, k): v for k, v in params.items()}
    family = named.get("classifier") or "DecisionTreeClassifier"
    factory, axes = models.FAMILIES[RUN_NAMES.get(family, family)]
    est = factory()
    tuned = {est.getParam(mllib): type(values[0])(named[name]) for name, mllib, values in axes if named.get(name) not in (None, "None")}
    spec = TELCO if named.get("dataset") == "2" else ECOM
    data, prep = models.prepared_training_rows(spark, root, spec, balance=named.get("balance") == "True")
    try:
        return PipelineModel(stages=[prep, est.fit(data.where("split = 'train'"), tuned)])
    finally:
        data.unpersist()


def promote_best(spark: SparkSession, root: str, store: ModelStore, dataset: int = 1) -> tuple[DataFrame, PipelineModel] | None:
    """Publish the best active run of ``dataset`` over all runs, even if it is no
    better than the current version. Returns the version row and the model read
    back from its version folder; None and no change without a candidate.

    A run whose files can't be read is fitted again from its recorded values;
    the version's manifest says so.
    """
    best = best_runs(store.runs()).where(F.col("dataset") == dataset).first()
    if best is None:
        return None
    model = saved_model(spark, best["model_uri"])
    refitted = model is None
    if refitted:
        model = refit(spark, root, store.runs().where(F.col("run_id") == best["run_id"]).first()["params"])
    row = store.publish(dataset, {"run_id": best["run_id"], "model_uri": best["model_uri"]}, model, refitted)
    return row, PipelineModel.load(f"{row.first()['model_uri']}/model")


def split_report(scored: DataFrame) -> DataFrame:
    """Per split (train, test, all): n, confusion counts, accuracy and balanced accuracy."""
    y, p = F.col("label").cast("int"), F.col("prediction")
    per = scored.groupBy("split").agg(
        F.count("*").alias("n"), F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    total = per.agg(*[F.sum(c).alias(c) for c in ("n", "tp", "fp", "tn", "fn")]).select(F.lit("all").alias("split"), "*")
    both = per.unionByName(total)
    pos, neg = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    recalls = F.array_compact(F.array(F.when(pos > 0, F.col("tp") / pos), F.when(neg > 0, F.col("tn") / neg)))
    bal = F.aggregate(recalls, F.lit(0.0), lambda a, x: a + x) / F.size(recalls)
    return both.select(
        "split", *[F.col(c).cast("bigint") for c in ("n", "tp", "fp", "tn", "fn")],
        ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"), F.when(F.size(recalls) > 0, bal).alias("balanced_accuracy"),
    )


def evaluate_on_splits(spark: SparkSession, root: str, model: PipelineModel, spec: DatasetSpec = ECOM) -> DataFrame:
    scored = model.transform(train_test_split(training_rows(spark, root, spec), spec.key)).withColumn("prediction", F.col("prediction").cast("int"))
    return split_report(scored)


# ---------------------------------------------------------------- jobs


def record_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Tune a decision tree for accuracy, save it and append the run."""
    store = ModelStore(spark, new_work_dir(spark, "runs"), history_root=root)
    grids = {"DecisionTreeClassifier": models.FAMILIES["DecisionTreeClassifier"][1]}
    runs = run_experiments(spark, root, store, ["DecisionTreeClassifier"], ("accuracy",), (False,), grids)
    ids = [r["run_id"] for r in runs]
    return store.runs().where(F.col("run_id").isin(ids)).select(
        "run_id", "run_name", "status", "lifecycle_stage", "params", "metrics", "start_time", "end_time", "model_uri"
    )


def train_and_promote(spark: SparkSession, root: str, spec: DatasetSpec = ECOM) -> DataFrame:
    """Tune a decision tree under three scorers, record the runs, publish the
    best run of the dataset and report the promoted model on all its rows."""
    store = ModelStore(spark, new_work_dir(spark, "training"), history_root=root)
    runs = run_experiments(spark, root, store, ["DecisionTreeClassifier"], spec=spec)
    _, promoted = promote_best(spark, root, store, spec.number)
    evaluate_on_splits(spark, root, promoted, spec).write.parquet(f"{store.folder}/promoted_report")
    rows = [(r["estimator"], r["run_id"], r["n_train"], r["n_test"], r["test_accuracy"], r["test_balanced_accuracy"]) for r in runs]
    return spark.createDataFrame(rows, "estimator string, run_id string, n_train bigint, n_test bigint, test_accuracy double, test_balanced_accuracy double")


def train_and_promote_job(spark: SparkSession, root: str) -> DataFrame:
    """The training flow for e-commerce customers."""
    return train_and_promote(spark, root)


def train_and_promote_telco_job(spark: SparkSession, root: str) -> DataFrame:
    """The training flow for telco customers, each by their latest snapshot."""
    return train_and_promote(spark, root, TELCO)


def experiment_sweep_job(spark: SparkSession, root: str, grids: dict | None = None) -> DataFrame:
    """Three families x three scorers x balancing, over one cached split each;
    then promote the best dataset-1 run and evaluate it per split. Tunes over
    each family's full grid unless ``grids`` names others."""
    store = ModelStore(spark, new_work_dir(spark, "sweep"), history_root=root)
    runs = run_experiments(spark, root, store, list(models.FAMILIES), models.SCORERS, (False, True), grids)
    _, promoted = promote_best(spark, root, store, 1)
    evaluate_on_splits(spark, root, promoted).write.mode("overwrite").parquet(f"{store.folder}/promoted_report")
    rows = [(r["classifier"], r["estimator"], r["balance"], r["run_id"], r["n_train"], r["n_test"], r["test_accuracy"], r["test_balanced_accuracy"]) for r in runs]
    return spark.createDataFrame(rows, RUN_COLUMNS)


def experiment_sweep_short_job(spark: SparkSession, root: str) -> DataFrame:
    """The same sweep with only a few grid points per family."""
    return experiment_sweep_job(spark, root, models.SHORT_GRIDS)


def promote_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the best dataset-1 run, with its model, as the next version in a fresh store."""
    promoted = promote_best(spark, root, ModelStore(spark, new_work_dir(spark, "model-store"), history_root=root), 1)
    if promoted is None:
        return spark.createDataFrame([], "version int, dataset int, run_id string, model_name string")
    return promoted[0].select("version", "dataset", "run_id", "model_name")


def evaluate_promoted_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit a decision tree on the training split, publish it, reload it from
    its version folder and report each split."""
    model, _ = models.fit_pipeline(spark, root, DecisionTreeClassifier(maxDepth=5, seed=models.SEED), fit_on="all")
    store = ModelStore(spark, new_work_dir(spark, "evaluation"))
    row = store.publish(1, {"run_id": "local-fit", "model_uri": None}, model).first()
    reloaded = PipelineModel.load(f"{row['model_uri']}/model")
    return evaluate_on_splits(spark, root, reloaded)


def calibration(scored: DataFrame, key: str, label: str) -> DataFrame:
    """Per decile of predicted ``probability``: rows, churned rows, mean prediction and observed rate.

    Equal probabilities keep the seeded hash order. A tree gives as many
    probabilities as it has leaves, so rows are numbered within each of these,
    spread by their hash, and its start is added.
    """
    units = scored.groupBy(F.col(key), "probability", F.col(label).cast("int").alias("churned")).agg(F.count("*").alias("n"))
    ranked = exclusive_offsets(units.withColumn("h", seeded_hash(F.col(key), models.SEED)), "h", [key, "churned"], "n", ["probability"])
    before = Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    starts = units.groupBy("probability").agg(F.sum("n").alias("size")).select("probability", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    rows = expand_counts(ranked, "n", "start", "place").join(F.broadcast(starts), "probability")  # one row per leaf
    decile = F.floor(10 * (F.col("first") + F.col("place")) / F.lit(scored.count())) + 1
    return rows.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_rows"), F.sum("churned").alias("churned"), F.round(F.avg("probability"), 12).alias("mean_predicted"),
        (F.sum("churned") / F.count("*")).alias("observed_rate"),
    )


def calibration_by_decile_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the churn probabilities of a model saved for promotion fit the test rows."""
    model, rows = models.fit_pipeline(spark, root, DecisionTreeClassifier(maxDepth=5, seed=models.SEED))
    folder = f"{new_work_dir(spark, 'candidate')}/model"
    model.write().save(folder)
    scored = PipelineModel.load(folder).transform(rows.where("split = 'test'"))
    scored = keep(scored.select(ECOM.key, ECOM.label, vector_to_array("probability")[1].alias("probability")), "calibration")
    return calibration(scored, ECOM.key, ECOM.label)


def _reference_model(spark: SparkSession, root: str, spec: DatasetSpec = ECOM) -> tuple[PipelineModel, DataFrame]:
    raw = training_rows(spark, root, spec)
    prep = Preparation.for_spec(spec).fit(raw)
    clf = DecisionTreeClassifier(maxDepth=5, seed=models.SEED).fit(prep.transform(raw))
    return PipelineModel(stages=[prep, clf]), raw


def reference_sample_job(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    """The first 300 prepared rows by CustomerID with predictions, no label."""
    model, raw = _reference_model(spark, root)
    first = head(raw, n)
    scored = models.predict(model, first)
    return scored.select("position", "CustomerID", vector_to_array("features").alias("features"), "prediction")


def drift_sensitivity_job(spark: SparkSession, root: str, n: int = 300, column: str = "Gender") -> DataFrame:
    """Perturb one prepared feature of the reference sample with a seeded draw
    from [0, 0, 0, 1], re-score, and test the feature and the prediction."""
    from pyspark.ml.functions import array_to_vector

    from churnkit.functions.stats import drift_category

    model, raw = _reference_model(spark, root)
    base = models.predict(model, head(raw, n).drop("position")).select("CustomerID", "features", "prediction").persist()
    i = ECOM.feature_columns.index(column)
    draws = F.array(*[F.lit(float(v)) for v in (0, 0, 0, 1)])
    draw = F.element_at(draws, (F.pmod(seeded_hash(F.col("CustomerID"), models.SEED), F.lit(4)) + 1).cast("int"))
    values = vector_to_array("features")
    changed = F.transform(values, lambda x, j: F.when(j == i, draw).otherwise(x))
    perturbed = base.select("CustomerID", array_to_vector(changed).alias("features"))
    rescored = model.stages[-1].transform(perturbed)
    sides = base.select(F.lit(drift.REFERENCE).alias("side"), vector_to_array("features")[i].alias(column), F.col("prediction").cast("long").alias("prediction")).unionByName(
        rescored.select(F.lit(drift.TARGET).alias("side"), vector_to_array("features")[i].alias(column), F.col("prediction").cast("long").alias("prediction"))
    )
    feature = drift.chi2_test(drift.long_text(sides, [column]), [column]).select(F.col("field").alias("column"), F.lit("chi2").alias("test"), "statistic", "p_value")
    pred = drift.ks_test(drift.long_numeric(sides, ["prediction"]), ["prediction"]).select(F.col("field").alias("column"), F.lit("ks").alias("test"), "statistic", "p_value")
    return feature.unionByName(pred).withColumn("category", drift_category(F.col("p_value")))


def check_log_drift_job(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    """Logged e-commerce requests against the 300-row reference sample."""
    schema = "column string, test string, statistic double, p_value double, category string"
    log = read_log(spark, root)
    if log.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    model, raw = _reference_model(spark, root)
    found = drift_from_table(log, model, head(raw, n).drop("position"), ECOM)
    return keep(found.drop("alert").withColumnRenamed("field", "column"), "drift-report")


def drift_from_table(log: DataFrame, model: PipelineModel, rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Drift report of a dataset's logged requests against ``rows`` of its table, field by field,
    and of the logged predictions against those that ``model`` gives for ``rows``."""
    fields = [F.col(f.name) for f in spec.feature_fields]
    reference = models.predict(model, rows).select(F.lit(drift.REFERENCE).alias("side"), F.col("prediction").cast("long").alias("prediction"), *fields)
    target = logged_features(log, spec).select(F.lit(drift.TARGET).alias("side"), F.col("prediction").cast("long").alias("prediction"), *fields)
    both, nums = keep(reference.unionByName(target), "drift-sides"), [*spec.numeric_features, "prediction"]
    return drift.report(drift.long_numeric(both, nums), drift.long_text(both, spec.string_features), nums, spec.string_features)


def drift_by_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged telco requests against each telco customer's latest snapshot.

    The stored report also has a row for the predictions."""
    model, customers = _reference_model(spark, root, TELCO)
    report = keep(drift_from_table(read_log(spark, root), model, customers, TELCO), "drift-report")
    return report.where("field <> 'prediction'")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROMOTE_MODEL_SQL = """
WITH c AS (
  SELECT run_id, metrics['test_accuracy_score'] AS s FROM experiment_runs
  WHERE lifecycle_stage = 'active' AND params['dataset'] = '1' AND metrics['test_accuracy_score'] IS NOT NULL
)
SELECT (SELECT max(version) FROM model_versions) + 1 AS version, 1 AS dataset, run_id, 'churn-prediction' AS model_name
FROM c ORDER BY s DESC, run_id LIMIT 1
"""
