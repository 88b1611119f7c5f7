"""Tree classifiers for churn: grids, cross-validation, fitting and scoring.

The prepared training rows are cached once. Cross-validation scores each
held-out fold with all requested scorers from the same predictions, and one fit
serves many grid points, so tuning a full grid takes few passes over the rows.
"""

from __future__ import annotations

import itertools
import math
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.clean import training_rows
from churnkit.operators.joint_boosting import score_boosting
from churnkit.operators.joint_trees import grow_trees
from churnkit.operators.split import balanced_split, split_with_folds, train_test_split
from churnkit.operators.stages import Preparation, PreparationModel
from churnkit.operators.tree_cuts import score_cuts, score_trees
from churnkit.session import keep
from churnkit.spec import ECOM, TELCO, DatasetSpec, read_table

SEED = 42
BOOSTING_ROUNDS = 100
SCORERS = ("accuracy", "balanced_accuracy", "roc_auc")

# Deep trees grow faster when each row remembers its node (cacheNodeIds); the trees are the same.
# Family name -> (estimator factory, grid axes as (reported name, MLlib param, values)).
FAMILIES = {
    "DecisionTreeClassifier": (
        lambda: DecisionTreeClassifier(seed=SEED, cacheNodeIds=True),
        [("max_depth", "maxDepth", [3, 5, 7, 10, 20, 30]), ("min_samples_leaf", "minInstancesPerNode", [1, 3, 5])],
    ),
    "RandomForestClassifier": (
        lambda: RandomForestClassifier(seed=SEED, cacheNodeIds=True),
        [
            ("n_estimators", "numTrees", [25, 50, 100, 150, 200]),
            ("max_features", "featureSubsetStrategy", ["sqrt", "log2", "all"]),
            ("max_depth", "maxDepth", [3, 6, 9, 30]),
            ("min_samples_leaf", "minInstancesPerNode", [1, 3, 5]),
        ],
    ),
    "GBTClassifier": (
        lambda: GBTClassifier(seed=SEED, maxIter=BOOSTING_ROUNDS),
        [
            ("learning_rate", "stepSize", [0.01, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4]),
            ("max_depth", "maxDepth", [2, 3, 4, 5, 6]),
            ("min_child_weight", "minInstancesPerNode", [1, 2]),
        ],
    ),
}

# A few points per family, for a quick look at a table; too few to tune a model.
SHORT_GRIDS = {
    "DecisionTreeClassifier": [("max_depth", "maxDepth", [5, 10]), ("min_samples_leaf", "minInstancesPerNode", [1, 5])],
    "RandomForestClassifier": [("n_estimators", "numTrees", [50]), ("max_features", "featureSubsetStrategy", ["sqrt"]), ("max_depth", "maxDepth", [6, 9])],
    "GBTClassifier": [("learning_rate", "stepSize", [0.1]), ("max_depth", "maxDepth", [3]), ("min_child_weight", "minInstancesPerNode", [1])],
}


def grid_points(axes: list) -> list[dict]:
    """Grid points in ascending grid order: {reported name: value}."""
    names = [a[0] for a in axes]
    return [dict(zip(names, values)) for values in itertools.product(*[a[2] for a in axes])]


def point_params(estimator, axes: list, point: dict) -> dict:
    return {estimator.getParam(mllib): point[name] for name, mllib, _ in axes}


def point_label(point: dict) -> str:
    return ",".join(f"{k}={v}" for k, v in point.items())


# ---------------------------------------------------------------- data


# Tree fits run many small jobs: a partition should be worth a task, and small
# enough that all cores share a table and no task reads much of a large one.
LEAST_ROWS, MOST_ROWS = 10_000, 100_000


def sized(df: DataFrame) -> DataFrame:
    """``df`` in equal partitions: one per core, or more or fewer to keep their rows between the two bounds."""
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, math.ceil(n / MOST_ROWS), min(cores, math.ceil(n / LEAST_ROWS))))


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    Many fits read the same split; a reliable checkpoint computes it once and
    cuts the lineage, so a lost executor re-reads files instead of redoing
    the ranking.
    """
    from churnkit.session import set_checkpoint

    set_checkpoint(df.sparkSession)
    return df.checkpoint(eager=True)


def prepared_training_rows(spark: SparkSession, root: str, spec: DatasetSpec = ECOM, cv: int = 2, balance: bool = False,
                           fit_on: str = "all") -> tuple[DataFrame, PreparationModel]:
    """Rows with split, fold, label and features, cached once for all fits."""
    raw = training_rows(spark, root, spec)
    if spec is TELCO:
        raw = keep(raw, "latest-snapshots")  # found once, read by several steps
    if balance:
        rows = balanced_folds(raw, spec, cv)
    else:
        rows = split_with_folds(raw, key=spec.key, label=spec.label, cv=cv)
    rows = sized(reliable(rows))
    median_rows = rows.where("split = 'train'") if fit_on == "train" else raw
    prep = Preparation.for_spec(spec).fit_parts(median_rows, raw)
    data = prep.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    return data, prep


def balanced_folds(raw: DataFrame, spec: DatasetSpec, cv: int) -> DataFrame:
    """Balanced split with class-ratio folds on its training rows."""
    return balanced_split(raw, key=spec.key, label=spec.label, cv=cv).drop("min_subset")


# ---------------------------------------------------------------- scoring


def scores(pred: DataFrame, scorers=SCORERS) -> dict[str, float]:
    """accuracy, balanced accuracy (mean recall over labels present), ROC AUC."""
    counts = pred.groupBy("label", "prediction").count().collect()
    n = sum(r["count"] for r in counts)
    correct = sum(r["count"] for r in counts if r["label"] == r["prediction"])
    per_label: dict = {}
    for r in counts:
        t, c = per_label.get(r["label"], (0, 0))
        per_label[r["label"]] = (t + r["count"], c + (r["count"] if r["label"] == r["prediction"] else 0))
    out = {
        "accuracy": correct / n if n else 0.0,
        "balanced_accuracy": sum(c / t for t, c in per_label.values()) / len(per_label) if per_label else 0.0,
    }
    if "roc_auc" in scorers:
        if len(per_label) < 2:
            out["roc_auc"] = 0.5
        else:
            out["roc_auc"] = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC", numBins=0).evaluate(pred)
    return out


def cross_validate(data: DataFrame, family: str, axes: list, cv: int = 2, scorers=SCORERS, parallelism: int = 4) -> list[dict]:
    """Per grid point: fold scores per scorer and their means.

    Boosted models are trained together (``joint_boosting``), and so are decision
    trees (``joint_trees``). Forests are fitted one by one. Trees and forests are
    made once per fold for the greatest depth and tree count; smaller ones are cut
    from them (``tree_cuts``).
    """
    points, train = grid_points(axes), data.where("split = 'train'")
    score = {"GBTClassifier": _score_boosted, "DecisionTreeClassifier": _score_grown}.get(family, _score_cuts)
    results = []
    for point, by_fold in zip(points, score(train, family, axes, points, cv, "roc_auc" in scorers, parallelism)):
        fold_scores = {s: [scores_[s] for scores_ in by_fold] for s in scorers}
        results.append({"point": point, "fold_scores": fold_scores, "mean": {s: sum(v) / cv for s, v in fold_scores.items()}})
    return results


def _score_boosted(train: DataFrame, family: str, axes: list, points: list[dict], cv: int, ranked: bool, parallelism: int) -> list[list[dict]]:
    return score_boosting(train, [(p["learning_rate"], p["max_depth"], p["min_child_weight"]) for p in points], cv, BOOSTING_ROUNDS)


NOTHING_HELD_OUT = {"accuracy": 0.0, "balanced_accuracy": 0.0, "roc_auc": 0.5}


def _score_grown(train: DataFrame, family: str, axes: list, points: list[dict], cv: int, ranked: bool, parallelism: int) -> list[list[dict]]:
    depths = sorted({p["max_depth"] for p in points})
    trees = grow_trees(train, sorted({p["min_samples_leaf"] for p in points}), cv, depths[-1])

    def run(key: tuple[int, int]) -> dict:
        return score_trees(trees[key], train.where(F.col("fold") == key[0]), depths, [1], ranked)

    with ThreadPool(max(1, parallelism)) as pool:
        found = dict(zip(trees, pool.map(run, trees, chunksize=1)))
    return [[found[fold, p["min_samples_leaf"]].get((p["max_depth"], 1), NOTHING_HELD_OUT) for fold in range(cv)] for p in points]


def _score_cuts(train: DataFrame, family: str, axes: list, points: list[dict], cv: int, ranked: bool, parallelism: int) -> list[list[dict]]:
    est = FAMILIES[family][0]()

    def cut_from(point: dict) -> dict:
        """The point whose model holds that of ``point``."""
        return {name: max(values) if name in ("max_depth", "n_estimators") else point[name] for name, _, values in axes}

    largest = [p for i, p in enumerate(points) if cut_from(p) == p]
    depths = sorted({p["max_depth"] for p in points})
    counts = sorted({p.get("n_estimators", 1) for p in points})

    def run(task: tuple[int, dict]) -> dict:
        fold, point = task
        model = est.fit(train.where(F.col("fold") != fold), point_params(est, axes, point))
        return score_cuts(model, train.where(F.col("fold") == fold), depths, counts, ranked)

    with ThreadPool(max(1, parallelism)) as pool:
        tasks = [(fold, point) for point in largest for fold in range(cv)]
        found = {(point_label(point), fold): scored for (fold, point), scored in zip(tasks, pool.map(run, tasks, chunksize=1))}
    return [
        [found[point_label(cut_from(p)), fold].get((p["max_depth"], p.get("n_estimators", 1)), NOTHING_HELD_OUT) for fold in range(cv)] for p in points
    ]


def best_point(results: list[dict], scorer: str) -> dict:
    """Highest mean score; ties go to the earliest point in grid order."""
    best = results[0]
    for r in results[1:]:
        if r["mean"][scorer] > best["mean"][scorer]:
            best = r
    return best


def fit_point(data: DataFrame, family: str, axes: list, point: dict):
    factory, _ = FAMILIES[family]
    est = factory()
    return est.fit(data.where("split = 'train'"), point_params(est, axes, point))


def test_scores(model, data: DataFrame) -> dict:
    return scores(model.transform(data.where("split = 'test'")), ("accuracy", "balanced_accuracy"))


def split_sizes(data: DataFrame) -> tuple[int, int]:
    c = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    return c.get("train", 0), c.get("test", 0)


def tune(spark: SparkSession, root: str, family: str, axes: list | None = None, scorer: str = "accuracy", cv: int = 2) -> DataFrame:
    """Tune a family by cross-validation, refit the best point, report test metrics."""
    axes = axes or FAMILIES[family][1]
    data, _ = prepared_training_rows(spark, root, cv=cv)
    try:
        results = cross_validate(data, family, axes, cv, (scorer,))
        best = best_point(results, scorer)
        model = fit_point(data, family, axes, best["point"])
        sc = test_scores(model, data)
        n_train, n_test = split_sizes(data)
    finally:
        data.unpersist()
    row = (family, {k: str(v) for k, v in best["point"].items()}, n_train, n_test, sc["accuracy"], sc["balanced_accuracy"])
    return spark.createDataFrame(
        [row], "family string, best_params map<string,string>, n_train bigint, n_test bigint, test_accuracy double, test_balanced_accuracy double"
    )


def grid_search_table(spark: SparkSession, root: str, family: str = "DecisionTreeClassifier", scorer: str = "accuracy", cv: int = 2) -> DataFrame:
    axes = FAMILIES[family][1]
    data, _ = prepared_training_rows(spark, root, cv=cv)
    try:
        results = cross_validate(data, family, axes, cv, (scorer,))
    finally:
        data.unpersist()
    best = best_point(results, scorer)
    rows = [
        (
            f"depth={r['point']['max_depth']},leaf={r['point']['min_samples_leaf']}" if family == "DecisionTreeClassifier" else point_label(r["point"]),
            r["fold_scores"][scorer], r["mean"][scorer], r is best,
        )
        for r in results
    ]
    return spark.createDataFrame(rows, "point string, fold_scores array<double>, mean_score double, is_best boolean")


# ---------------------------------------------------------------- fitted pipelines


def fit_pipeline(spark: SparkSession, root: str, classifier, fit_on: str = "train", train_only: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Preparation plus a classifier as one PipelineModel; returns it and the split rows."""
    raw = read_table(spark, root, ECOM.table)
    rows = train_test_split(raw) if train_only else raw.withColumn("split", F.lit("train"))
    median_rows = rows.where("split = 'train'") if fit_on == "train" else raw
    prep = Preparation.for_spec(ECOM).fit_parts(median_rows, raw)
    train = prep.transform(rows.where("split = 'train'"))
    model = classifier.fit(train)
    return PipelineModel(stages=[prep, model]), rows


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with an integer 0/1 ``prediction``; any label present is ignored."""
    scored = model.transform(rows.drop("Churn") if "Churn" in rows.columns else rows)
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def importances(model, features: list[str], spark: SparkSession) -> DataFrame:
    """(feature, importance, rank) from a fitted tree model, largest first."""
    vals = model.featureImportances.toArray().tolist()
    rows = sorted(zip(features, vals), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int")


def split_counts(model, features: list[str], spark: SparkSession, folder: str) -> DataFrame:
    """Internal nodes per feature over all trees, read from the saved model."""
    model.write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data")
    internal = nodes.where(F.col("nodeData.leftChild") != -1).groupBy(F.col("nodeData.split.featureIndex").alias("i")).agg(F.count("*").alias("n_splits"))
    names = spark.createDataFrame(list(enumerate(features)), "i int, feature string")
    return internal.join(F.broadcast(names), "i").select("feature", F.col("n_splits").cast("bigint"))


# ---------------------------------------------------------------- jobs


def train_decision_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """Tune a decision tree on the prepared e-commerce table and report test metrics."""
    return tune(spark, root, "DecisionTreeClassifier")


def train_random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Tune a random forest on the prepared e-commerce table and report test metrics."""
    return tune(spark, root, "RandomForestClassifier")


def train_boosted_trees_job(spark: SparkSession, root: str) -> DataFrame:
    """Tune gradient-boosted trees on the prepared e-commerce table and report test metrics."""
    return tune(spark, root, "GBTClassifier")


def grid_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated score of every decision-tree grid point, best marked."""
    return grid_search_table(spark, root)


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of a depth-5 decision tree, largest first."""
    model, _ = fit_pipeline(spark, root, DecisionTreeClassifier(maxDepth=5, seed=SEED), fit_on="all")
    return importances(model.stages[-1], ECOM.feature_columns, spark)


def split_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Splits per feature over all trees of a boosted model."""
    from churnkit.session import new_work_dir

    gbt = GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=SEED)
    model, _ = fit_pipeline(spark, root, gbt, fit_on="all")
    return split_counts(model.stages[-1], ECOM.feature_columns, spark, new_work_dir(spark, "boosted-model"))


def score_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Decision tree on the training split (medians from training rows) scoring every row."""
    model, _ = fit_pipeline(spark, root, DecisionTreeClassifier(maxDepth=5, seed=SEED), fit_on="train")
    rows = read_table(spark, root, ECOM.table)
    return predict(model, rows).select("CustomerID", "prediction")


def persist_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted preparation and tree for dataset 1, reload it in a new
    session and check that every row gets the same prediction."""
    from churnkit.session import new_work_dir

    model, _ = fit_pipeline(spark, root, DecisionTreeClassifier(seed=SEED), fit_on="all", train_only=False)
    path = f"{new_work_dir(spark, 'models')}/dataset=1/version=1"
    model.write().save(path)
    # Reload through a new session (own SQL conf and views), without training data.
    fresh = spark.newSession()
    loaded = PipelineModel.load(path)
    rows = read_table(fresh, root, ECOM.table)
    scored_cols = ["label", "features", "rawPrediction", "probability", "prediction"]
    saved = predict(model, rows).withColumnRenamed("prediction", "prediction_saved").drop(*scored_cols)
    both = predict(loaded, saved)
    return both.select("CustomerID", "prediction_saved", F.col("prediction").alias("prediction_loaded")).withColumn(
        "same", F.col("prediction_saved") == F.col("prediction_loaded")
    )
