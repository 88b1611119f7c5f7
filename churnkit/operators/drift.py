"""Drift between a reference and a target side of logged requests.

Both sides are tagged and unioned, so each test is one grouped aggregate on
(field, value, side) followed by a small per-field reduction:

* numeric fields: two-sample Kolmogorov-Smirnov D from cumulative counts over
  the distinct values of each field (or, for logs too large for exact ranks,
  from mergeable quantile summaries);
* text fields: Pearson chi-square on the side-by-value table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import records as R
from churnkit.functions.columns import bin_edges, bin_of, col, is_numeric
from churnkit.functions.stats import chi2_pvalue, drift_category, ks_pvalue
from churnkit.operators.daily_profiles import SKETCH_SIZE, sketch_distances
from churnkit.session import keep
from churnkit.sources.prediction_log import DRIFT_CUTOFF, logged_features, read_log
from churnkit.spec import ECOM

REFERENCE, TARGET = "reference", "target"

NUMERIC_FIELDS = [f for f in ECOM.feature_fields if is_numeric(f.dataType)]
TEXT_FIELDS = [f for f in ECOM.feature_fields if isinstance(f.dataType, T.StringType)]


def typed_sides(log: DataFrame, cutoff: str = DRIFT_CUTOFF) -> DataFrame:
    """Logged e-commerce features with prediction and side: reference before ``cutoff``, target after."""
    side = F.when(F.col("ts") < F.lit(cutoff).cast("timestamp"), REFERENCE).otherwise(TARGET)
    return logged_features(log, ECOM).select(
        side.alias("side"), F.col("prediction").cast("long").alias("prediction"), *[col(f.name) for f in ECOM.feature_fields]
    )


def long_numeric(df: DataFrame, fields: list[str]) -> DataFrame:
    """(field, side, value) for non-missing numeric values."""
    cells = [F.struct(F.lit(c).alias("field"), F.nanvl(col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in fields]
    return df.select("side", F.explode(F.array(*cells)).alias("s")).select("s.field", "side", "s.value").where(F.col("value").isNotNull())


def long_text(df: DataFrame, fields: list[str]) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("field"), col(c).cast("string").alias("value")) for c in fields]
    return df.select("side", F.explode(F.array(*cells)).alias("s")).select("s.field", "side", "s.value").where(F.col("value").isNotNull())


# Fields with at most this many distinct values accumulate in one window task
# each; wider fields take the bucketed plan.
SMALL_DISTINCT = 1_000_000


def _ks_finish(per_field: DataFrame, fields: list[str] | None, spark: SparkSession) -> DataFrame:
    out = per_field.select(
        "field", F.col("n_reference").cast("bigint"), F.col("n_target").cast("bigint"),
        F.when((F.col("n_reference") > 0) & (F.col("n_target") > 0), F.col("d")).alias("statistic"),
    )
    out = out.withColumn("p_value", ks_pvalue(F.col("statistic"), F.col("n_reference"), F.col("n_target")))
    if fields:
        out = _all_fields(spark, fields).join(out, "field", "left").select(
            "field", F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"),
            F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"), "statistic", "p_value",
        )
    return out


def _ks_from_window(counts: DataFrame, fields: list[str] | None, spark: SparkSession) -> DataFrame:
    upto = Window.partitionBy("field").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("field")
    cum = counts.select(
        "field", F.sum("r").over(upto).alias("cr"), F.sum("t").over(upto).alias("ct"),
        F.sum("r").over(whole).alias("nr"), F.sum("t").over(whole).alias("nt"),
    )
    gap = F.abs(F.try_divide(F.col("ct").cast("double"), F.col("nt")) - F.try_divide(F.col("cr").cast("double"), F.col("nr")))
    per_field = cum.groupBy("field").agg(F.first("nr").alias("n_reference"), F.first("nt").alias("n_target"), F.max(gap).alias("d"))
    return _ks_finish(per_field, fields, spark)


def ks_test(long: DataFrame, fields: list[str] | None = None, buckets: int = 128, accuracy: int = 1000,
            small_distinct: int = SMALL_DISTINCT) -> DataFrame:
    """(field, n_reference, n_target, statistic, p_value), exact.

    Counts per (field, value) and side are accumulated in value order. So
    that no task holds every distinct value of a field, values are split into
    ordered buckets by sketch cut points; bucket totals give running offsets
    (at most fields x buckets rows, broadcast), and each bucket accumulates
    its own rows in parallel. D is the largest gap between the two empirical
    distribution functions over all distinct values.
    """
    counts = long.groupBy("field", "value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("r"), F.count_if(F.col("side") == TARGET).alias("t")
    )
    widest = counts.groupBy("field").count().agg(F.max("count")).first()[0] or 0
    if widest <= small_distinct:
        return _ks_from_window(counts, fields, long.sparkSession)
    cut_probs = [i / buckets for i in range(1, buckets)]
    stats = counts.groupBy("field").agg(
        F.sum("r").alias("nr"), F.sum("t").alias("nt"),
        F.array_sort(F.array_distinct(F.percentile_approx("value", cut_probs, accuracy))).alias("cuts"),
    )
    # One row per field: a schema-bounded broadcast.
    bucketed = counts.join(F.broadcast(stats), "field").withColumn("b", F.size(F.filter("cuts", lambda x: x < F.col("value")))).drop("cuts")
    totals = bucketed.groupBy("field", "b").agg(F.sum("r").alias("br"), F.sum("t").alias("bt"))
    before = Window.partitionBy("field").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "field", "b", F.coalesce(F.sum("br").over(before), F.lit(0)).alias("or"), F.coalesce(F.sum("bt").over(before), F.lit(0)).alias("ot")
    )
    upto = Window.partitionBy("field", "b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = bucketed.join(F.broadcast(offsets), ["field", "b"]).select(
        "field", "nr", "nt", (F.col("or") + F.sum("r").over(upto)).alias("cr"), (F.col("ot") + F.sum("t").over(upto)).alias("ct")
    )
    gap = F.abs(F.try_divide(F.col("ct").cast("double"), F.col("nt")) - F.try_divide(F.col("cr").cast("double"), F.col("nr")))
    per_field = cum.groupBy("field").agg(F.first("nr").alias("n_reference"), F.first("nt").alias("n_target"), F.max(gap).alias("d"))
    return _ks_finish(per_field, fields, long.sparkSession)


def ks_sketch(long: DataFrame) -> DataFrame:
    """(field, n_reference, n_target, statistic): D from one quantile sketch per field and side, within 0.02.

    After the sketches are made, the cost no longer depends on the log.
    """
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("quantiles")
    sides = keep(long.groupBy("field", "side").agg(F.count("*").alias("n"), sketch), "side-sketches")
    reference, target = (sides.where(F.col("side") == s).select("field", F.col("n").alias(f"n_{s}"), "quantiles") for s in (REFERENCE, TARGET))
    found = sketch_distances(target, reference, ["field"]).select("field", "n_target", F.col("distance").alias("statistic"))
    return reference.drop("quantiles").join(found, "field", "full").select("field", "n_reference", "n_target", "statistic")


def chi2_test(long: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """(field, k, statistic, p_value): Pearson chi-square of side by value."""
    counts = long.groupBy("field", "value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("r"), F.count_if(F.col("side") == TARGET).alias("t")
    )
    whole = Window.partitionBy("field")
    tot = counts.select(
        "field", "r", "t", F.sum("r").over(whole).alias("side_r"), F.sum("t").over(whole).alias("side_t"),
    )
    n = F.col("side_r") + F.col("side_t")
    er = (F.col("r") + F.col("t")) * F.col("side_r") / n
    et = (F.col("r") + F.col("t")) * F.col("side_t") / n
    term = F.pow(F.col("r") - er, 2) / er + F.pow(F.col("t") - et, 2) / et
    per_field = tot.groupBy("field").agg(
        F.count("*").cast("int").alias("k"), F.first("side_r").alias("side_r"), F.first("side_t").alias("side_t"), F.sum(term).alias("_stat")
    )
    usable = (F.col("k") >= 2) & (F.col("side_r") > 0) & (F.col("side_t") > 0)
    out = per_field.select("field", "k", F.when(usable, F.col("_stat")).alias("statistic"), F.when(usable, F.col("k") - 1).alias("_dof"))
    out = out.withColumn("p_value", chi2_pvalue(F.col("statistic"), F.col("_dof").cast("double"))).drop("_dof")
    if fields:
        out = _all_fields(long.sparkSession, fields).join(out, "field", "left").select(
            "field", F.coalesce("k", F.lit(0)).cast("int").alias("k"), "statistic", "p_value"
        )
    return out


def _all_fields(spark: SparkSession, fields: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in fields], "field string")


def report(numeric_long: DataFrame, text_long: DataFrame, numeric_fields: list[str], text_fields: list[str]) -> DataFrame:
    """A drift category per field: DRIFT (p < 0.05), POSSIBLE_DRIFT (p < 0.15)
    or NO_DRIFT; NULL when unscorable. ``alert`` marks the first two."""
    ks = ks_test(numeric_long, numeric_fields).select("field", F.lit("ks").alias("test"), "statistic", "p_value")
    chi = chi2_test(text_long, text_fields).select("field", F.lit("chi2").alias("test"), "statistic", "p_value")
    both = ks.unionByName(chi)
    category = drift_category(F.col("p_value"))
    return both.select("field", "test", "statistic", "p_value", category.alias("category"), F.coalesce(category.isin("DRIFT", "POSSIBLE_DRIFT"), F.lit(False)).alias("alert"))


def double_histogram(long: DataFrame, fields: list[str], bins: int = 10) -> DataFrame:
    data = long.where(F.col("field").isin(*fields))
    ranges = data.groupBy("field").agg(F.min("value").alias("mn"), F.max("value").alias("mx")).select(
        "field",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo_"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi_"),
    )
    # One row per field: a fixed, small broadcast.
    binned = data.join(F.broadcast(ranges), "field").select(
        "field", "side", bin_of(F.col("value"), F.col("lo_"), F.col("hi_"), bins).alias("bin")
    ).groupBy("field", "bin").agg(
        F.count_if(F.col("side") == REFERENCE).alias("n_reference"), F.count_if(F.col("side") == TARGET).alias("n_target")
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    lo, hi = bin_edges(F.col("lo_"), F.col("hi_"), F.col("bin"), bins)
    return grid.join(binned, ["field", "bin"], "left").select(
        "field", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"), F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"),
    )


def distribution_difference(text_long: DataFrame, field: str = "Gender", top: int = 20) -> DataFrame:
    counts = text_long.where(F.col("field") == field).groupBy("value").agg(
        F.count_if(F.col("side") == REFERENCE).alias("n_reference"), F.count_if(F.col("side") == TARGET).alias("n_target")
    ).where("n_reference > 0 AND n_target > 0")
    ranked = counts.orderBy(F.desc("n_reference"), "value").limit(top)
    w = Window.orderBy(F.desc("n_reference"), "value")
    return ranked.select(
        "value", "n_reference", "n_target", (F.col("n_reference") - F.col("n_target")).alias("difference"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


# ---------------------------------------------------------------- jobs over the log


def _sides(spark: SparkSession, root: str) -> DataFrame:
    return typed_sides(read_log(spark, root))


def _numeric_names() -> list[str]:
    return [f.name for f in NUMERIC_FIELDS] + ["prediction"]


def _text_names() -> list[str]:
    return [f.name for f in TEXT_FIELDS]


def drift_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact Kolmogorov-Smirnov drift of the numeric fields of logged e-commerce requests."""
    return ks_test(long_numeric(_sides(spark, root), _numeric_names()), _numeric_names())


def drift_numeric_sketch_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based Kolmogorov-Smirnov statistic for logs too large for exact ranks."""
    found = ks_sketch(long_numeric(_sides(spark, root), _numeric_names()))
    return _all_fields(spark, _numeric_names()).join(found, "field", "left").select(
        "field", F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"),
        F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"), "statistic",
    )


def drift_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square drift of the text fields of logged e-commerce requests."""
    return chi2_test(long_text(_sides(spark, root), _text_names()), _text_names())


def drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """A drift category and alert per field of logged e-commerce requests."""
    s = keep(_sides(spark, root), "log-sides")  # both tests read the typed fields, not the records
    return report(long_numeric(s, _numeric_names()), long_text(s, _text_names()), _numeric_names(), _text_names())


def double_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Reference and target histograms of tenure and cashback on shared bins."""
    return double_histogram(long_numeric(_sides(spark, root), ["Tenure", "CashbackAmount"]), ["Tenure", "CashbackAmount"])


def distribution_difference_job(spark: SparkSession, root: str) -> DataFrame:
    """Reference minus target counts of the Gender values seen on both sides."""
    return distribution_difference(long_text(_sides(spark, root), ["Gender"]), "Gender")


def approx_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch profile of every logged e-commerce record (all log rows)."""
    from churnkit.operators.profile import approx_profile

    log = read_log(spark, root)
    v = R.parse(F.col("record"))
    recs = log.select(v.alias("v"), R.key_count(v).alias("k")).where("k > 13")
    schema = T.StructType([f for f in ECOM.schema.fields if f.name != "CustomerID"])
    typed = recs.select(*R.typed_record(F.col("v"), schema))
    return approx_profile(typed, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SIDES_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, log_id) AS rn FROM prediction_log) WHERE rn = 1
), o AS (
  SELECT *, CASE WHEN ts < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 'reference' ELSE 'target' END AS side
  FROM f WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND len(json_keys(record)) > 13
)"""


def _num_sql(name: str, integer: bool) -> str:
    path = f"'$.\"{name}\"'"
    kinds = "('BIGINT', 'UBIGINT')" if integer else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"SELECT '{name}' AS field, side, CASE WHEN json_type(record, {path}) IN {kinds} THEN json_extract(record, {path})::DOUBLE END AS value FROM o"


_NUM_LONG_SQL = "\nUNION ALL\n".join(
    [_num_sql(f.name, isinstance(f.dataType, T.LongType)) for f in NUMERIC_FIELDS]
    + ["SELECT 'prediction', side, prediction::DOUBLE FROM o"]
)

_TEXT_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS field, side, CASE WHEN json_type(record, '$.\"{f.name}\"') = 'VARCHAR' THEN json_extract_string(record, '$.\"{f.name}\"') END AS value FROM o"
    for f in TEXT_FIELDS
)

DRIFT_NUMERIC_STAT_SQL = _SIDES_SQL + f""",
l AS (SELECT * FROM ({_NUM_LONG_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT field, value, count(*) FILTER (WHERE side = 'reference') AS r, count(*) FILTER (WHERE side = 'target') AS t FROM l GROUP BY ALL),
cum AS (SELECT field, sum(r) OVER (PARTITION BY field ORDER BY value) AS cr, sum(t) OVER (PARTITION BY field ORDER BY value) AS ct,
               sum(r) OVER (PARTITION BY field) AS nr, sum(t) OVER (PARTITION BY field) AS nt FROM c)
SELECT field, max(nr)::BIGINT AS n_reference, max(nt)::BIGINT AS n_target,
       CASE WHEN max(nr) > 0 AND max(nt) > 0 THEN max(abs(ct / nt - cr / nr)) END AS statistic
FROM cum GROUP BY field
"""

DRIFT_CATEGORICAL_STAT_SQL = _SIDES_SQL + f""",
l AS (SELECT * FROM ({_TEXT_LONG_SQL}) WHERE value IS NOT NULL),
c AS (SELECT field, value, count(*) FILTER (WHERE side = 'reference') AS r, count(*) FILTER (WHERE side = 'target') AS t FROM l GROUP BY ALL),
m AS (SELECT *, sum(r) OVER (PARTITION BY field) AS rr, sum(t) OVER (PARTITION BY field) AS tt FROM c)
SELECT field, count(*)::INTEGER AS k,
       CASE WHEN count(*) >= 2 AND max(rr) > 0 AND max(tt) > 0 THEN
         sum(pow(r - (r + t) * rr / (rr + tt), 2) / ((r + t) * rr / (rr + tt)) + pow(t - (r + t) * tt / (rr + tt), 2) / ((r + t) * tt / (rr + tt))) END AS statistic
FROM m GROUP BY field
"""

DOUBLE_HISTOGRAM_SQL = _SIDES_SQL + """,
l AS (SELECT * FROM (""" + _num_sql("Tenure", False) + "\nUNION ALL\n" + _num_sql("CashbackAmount", False) + """) WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT field, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM l GROUP BY field),
g AS (SELECT r.*, unnest(range(0, 10))::INTEGER AS bin FROM r),
e AS (SELECT field, bin, lo + bin * ((hi - lo) / 10.0) AS lo, lo + (bin + 1) * ((hi - lo) / 10.0) AS hi FROM g)
SELECT e.field, e.bin, e.lo, e.hi, count(*) FILTER (WHERE side = 'reference') AS n_reference, count(*) FILTER (WHERE side = 'target') AS n_target
FROM e LEFT JOIN l ON e.field = l.field AND (l.value >= e.lo OR e.bin = 0) AND (l.value < e.hi OR e.bin = 9)
GROUP BY ALL
"""

DISTRIBUTION_DIFFERENCE_SQL = _SIDES_SQL + """,
l AS (SELECT side, CASE WHEN json_type(record, '$.Gender') = 'VARCHAR' THEN json_extract_string(record, '$.Gender') END AS value FROM o),
c AS (SELECT value, count(*) FILTER (WHERE side = 'reference') AS n_reference, count(*) FILTER (WHERE side = 'target') AS n_target
      FROM l WHERE value IS NOT NULL GROUP BY value)
SELECT value, n_reference, n_target, n_reference - n_target AS difference,
       (row_number() OVER (ORDER BY n_reference DESC, value))::INTEGER AS rank
FROM c WHERE n_reference > 0 AND n_target > 0 ORDER BY n_reference DESC, value LIMIT 20
"""

# The asymptotic p-value in the same two-branch form as ``ks_pvalue``: the
# alternating series for lambda >= 1, the theta-function form below it.
DRIFT_NUMERIC_SQL = DRIFT_NUMERIC_STAT_SQL.replace("SELECT field, max(nr)::BIGINT AS n_reference", "SELECT * FROM (SELECT field, max(nr)::BIGINT AS n_reference", 1).rstrip() + """
) s0, LATERAL (
  SELECT CASE WHEN statistic IS NULL THEN NULL WHEN statistic = 0 THEN 1.0 ELSE greatest(least(
    CASE WHEN sqrt(n_reference * n_target / (n_reference + n_target)) * statistic < 1 THEN
      1 - sqrt(2 * pi()) / (sqrt(n_reference * n_target / (n_reference + n_target)) * statistic)
        * (SELECT sum(exp(-pow(2 * j - 1, 2) * pow(pi(), 2) / (8 * (n_reference * n_target / (n_reference + n_target)) * statistic * statistic))) FROM range(1, 101) r(j))
    ELSE 2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * (n_reference * n_target / (n_reference + n_target)) * statistic * statistic)) FROM range(1, 101) r(j))
    END, 1.0), 0.0) END AS p_value
) p
"""
