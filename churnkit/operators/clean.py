"""Cleaning and encoding: ids, label, missing values, outliers, categories.

Fitted statistics (medians, quantile bounds, category codes) are computed in
one wide aggregate per step and are the only values that reach the driver;
the rows themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.columns import col, is_missing, is_numeric, numeric_columns, present, seeded_hash, string_columns
from churnkit.plans.quantiles import quantiles_dict
from churnkit.spec import ECOM, ID_COLUMNS, TELCO, read_table

# Codes tables up to this many (column, value) pairs are inlined as map
# literals; larger ones are applied with a join.
INLINE_CODES_LIMIT = 20000


# ---------------------------------------------------------------- operators


def drop_columns(df: DataFrame, names: tuple = ID_COLUMNS) -> DataFrame:
    """Drop id and snapshot columns by exact (case-sensitive) name."""
    return df.select(*[col(c) for c in df.columns if c not in names])


def select_by_type(df: DataFrame) -> DataFrame:
    """(column, position, kind): numeric for integer and floating types."""
    rows = [
        (f.name, i, "numeric" if is_numeric(f.dataType) else "categorical")
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, "column string, position int, kind string")


def encode_label(df: DataFrame, label: str = "Churn") -> DataFrame:
    """Text label 'No' -> 0, 'Yes' -> 1; any other text fails the job.

    A numeric label, or a table without one, passes through unchanged.
    """
    if label not in df.columns or is_numeric(df.schema[label].dataType):
        return df
    c = col(label)
    coded = (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == "No", F.lit(0))
        .when(c == "Yes", F.lit(1))
        .otherwise(F.raise_error(F.concat(F.lit("label is neither 'No' nor 'Yes': "), c)))
        .cast("int")
    )
    return df.withColumn(label, coded)


def present_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) for every non-missing numeric cell, as doubles."""
    cells = [F.struct(F.lit(c).alias("column"), present(df, c).cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*cells)).alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull())


def median_fill_values(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Per column: missing count, present count and exact median.

    The medians come from the distributed exact quantile plan, so no task
    holds every distinct value of a column.
    """
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs += [F.count_if(is_missing(df, c)).alias(f"m_{c}"), F.count(present(df, c)).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    medians = quantiles_dict(present_values(df, columns), columns, [0.5])
    return {c: {"n_missing": row[f"m_{c}"], "n_present": row[f"n_{c}"], "median": medians[c][0]} for c in columns}


def impute_median(df: DataFrame, columns: list[str] | None = None, fills: dict | None = None) -> DataFrame:
    """Fill missing (null or NaN) numeric values with the exact median.

    Only columns with at least one missing value change; they become double.
    ``fills`` may carry medians fitted elsewhere (e.g. on training rows).
    """
    if columns is None:
        columns = numeric_columns(df)
    if fills is None:
        stats = median_fill_values(df, columns)
        fills = {c: s["median"] for c, s in stats.items() if s["n_missing"] > 0}
    out = []
    for f in df.schema.fields:
        if f.name in fills:
            out.append(F.coalesce(present(df, f.name).cast("double"), F.lit(fills[f.name]).cast("double")).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def quantile_bounds(df: DataFrame, columns: list[str], lo_p: float, hi_p: float, whisker: float = 1.5) -> DataFrame:
    """(column, q_lo, q_hi, lower, upper) with interpolated exact quantiles."""
    q = quantiles_dict(present_values(df, columns), columns, [lo_p, hi_p])
    stacked = df.sparkSession.createDataFrame([(c, q[c][0], q[c][1]) for c in columns], "column string, q1 double, q3 double")
    iqr = F.col("q3") - F.col("q1")
    return stacked.select(
        "column", "q1", "q3", (F.col("q1") - whisker * iqr).alias("lower"), (F.col("q3") + whisker * iqr).alias("upper")
    )


def iqr_bounds(df: DataFrame, th1: float = 0.25, th3: float = 0.75, exclude: tuple = ("CustomerID", "Churn")) -> DataFrame:
    """Interquartile outlier bounds per numeric column."""
    return quantile_bounds(df, numeric_columns(df, exclude), th1, th3)


def stddev_bounds(df: DataFrame, scale: float = 3.0, exclude: tuple = ("CustomerID", "Churn")) -> DataFrame:
    """mean +- scale * sample standard deviation, per numeric column."""
    columns = numeric_columns(df, exclude)
    aggs = []
    for c in columns:
        v = present(df, c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")))
    stacked = df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")
    return stacked.select(
        "column", "mean", "std",
        (F.col("mean") - scale * F.col("std")).alias("lower"),
        (F.col("mean") + scale * F.col("std")).alias("upper"),
    )


def outlier_bounds(df: DataFrame, column: str = "Tenure", lo_p: float = 0.05, hi_p: float = 0.95) -> tuple:
    """Median fill value, then the whisker bounds of the filled column."""
    median = median_fill_values(df, [column])[column]["median"]
    filled = F.coalesce(present(df, column).cast("double"), F.lit(median).cast("double"))
    long = df.select(F.lit(column).alias("column"), filled.alias("value")).where(F.col("value").isNotNull())
    q = quantiles_dict(long, [column], [lo_p, hi_p])[column]
    if q[0] is None:
        return median, None, None
    spread = q[1] - q[0]
    return median, q[0] - 1.5 * spread, q[1] + 1.5 * spread


def _filled(df: DataFrame, column: str, median) -> Column:
    return F.coalesce(present(df, column).cast("double"), F.lit(median).cast("double"))


def filter_outliers(df: DataFrame, column: str = "Tenure", lo_p: float = 0.05, hi_p: float = 0.95) -> DataFrame:
    """Median-fill ``column``, then keep rows inside the wide quantile bounds."""
    median, lower, upper = outlier_bounds(df, column, lo_p, hi_p)
    filled = df.withColumn(column, _filled(df, column, median))
    if lower is None:
        return filled.limit(0)
    return filled.where(col(column).between(lower, upper))


def rows_retained(df: DataFrame, column: str = "Tenure", lo_p: float = 0.05, hi_p: float = 0.95) -> DataFrame:
    median, lower, upper = outlier_bounds(df, column, lo_p, hi_p)
    v = _filled(df, column, median)
    keep = v.between(lower, upper) if lower is not None else F.lit(False)
    return df.agg(F.count("*").alias("rows_in"), F.count_if(keep).alias("rows_kept")).select(
        "rows_in", "rows_kept", F.bround(F.try_divide(F.col("rows_kept") * 100.0, F.col("rows_in")), 2).alias("pct_kept")
    )


def fit_ordinal(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, code): distinct non-null values in code-point order from 0.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    if columns is None:
        columns = string_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, code int")
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), col(c).alias("value")) for c in columns])).alias("s")
    ).select("s.column", "s.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def codes_as_dict(codes: DataFrame, limit: int = INLINE_CODES_LIMIT) -> dict[str, list[str]] | None:
    """Fitted codes as {column: values in code order}, or None above ``limit``."""
    if codes.limit(limit + 1).count() > limit:
        return None
    out: dict[str, list[str]] = {}
    for r in codes.orderBy("column", "code").collect():
        out.setdefault(r["column"], []).append(r["value"])
    return out


def ordinal_expr(c: Column, values: list[str], name: str, strict: bool = True) -> Column:
    """Category -> its code as a double; unseen or null fails when strict."""
    if values:
        mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
        code = F.try_element_at(mapping, c)
    else:
        code = F.lit(None).cast("double")
    if not strict:
        return code
    return F.when(
        code.isNull(), F.raise_error(F.concat(F.lit(f"unseen or missing category in {name}: "), F.coalesce(c, F.lit("NULL"))))
    ).otherwise(code).cast("double")


def apply_ordinal(df: DataFrame, codes: DataFrame | dict, strict: bool = True) -> DataFrame:
    """Replace categories with their fitted codes as doubles.

    Small code tables become map literals (no shuffle); large ones are joined.
    """
    mapping = codes if isinstance(codes, dict) else codes_as_dict(codes)
    if mapping is not None:
        return df.select(
            *[ordinal_expr(col(c), mapping[c], c, strict).alias(c) if c in mapping else col(c) for c in df.columns]
        )
    out = df
    for c in string_columns(df):
        table = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").cast("double").alias(f"_c_{c}"))
        out = out.join(table, col(c).eqNullSafe(F.col(f"_v_{c}")), "left")
        code = F.col(f"_c_{c}")
        if strict:
            code = F.when(code.isNull(), F.raise_error(F.lit(f"unseen or missing category in {c}"))).otherwise(code).cast("double")
        out = out.withColumn(c, code).drop(f"_v_{c}", f"_c_{c}")
    return out


def filter_class(df: DataFrame, k: int = 1, label: str = "Churn") -> DataFrame:
    return df.where(col(label) == k)


def perturb_column(df: DataFrame, column: str = "Gender", values: tuple = (0, 0, 0, 1), seed: int = 42, key: str = "CustomerID") -> DataFrame:
    """Overwrite ``column`` with a per-key seeded draw from ``values``."""
    h = seeded_hash(col(key), seed)
    pick = F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))
    return df.withColumn(column, pick)


def latest_snapshot(df: DataFrame, key: str = "customerID", time: str = "UpdatedAt") -> DataFrame:
    """One row per ``key``, the one with the largest ``time``; its nulls stay.

    Partial maxima are taken before the shuffle, so a customer with very many
    snapshots is no hot key. Among different rows of the same time the largest wins.
    """
    rest = [c for c in df.columns if c not in (key, time)]
    newest = df.groupBy(col(key)).agg(F.max(F.struct(col(time), *[col(c) for c in rest])).alias("_newest"))
    return newest.select(*[col(key) if c == key else F.col("_newest").getField(c).alias(c) for c in df.columns])


def training_rows(spark: SparkSession, root: str, spec: DatasetSpec = ECOM) -> DataFrame:
    """The rows a dataset's models learn from: all e-commerce rows, the latest snapshot of each telco customer."""
    rows = read_table(spark, root, spec.table)
    return latest_snapshot(rows) if spec is TELCO else rows


def prepare(df: DataFrame, label: str = "Churn", drop: tuple = ("CustomerID", "customerID", "UpdatedAt"),
            remove_outliers: bool = False, fills: dict | None = None, codes: dict | None = None) -> tuple[DataFrame, dict, dict]:
    """The preparation chain: drop ids, encode the label, NaN to null, median
    fill, optional tenure outlier filter, ordinal codes. Returns the prepared
    frame and the fitted medians and codes for reuse when scoring."""
    out = encode_label(drop_columns(df, drop), label)
    nums = numeric_columns(out, (label, *ID_COLUMNS))
    if fills is None:
        stats = median_fill_values(out, nums)
        fills = {c: s["median"] for c, s in stats.items() if s["n_missing"] > 0}
    out = impute_median(out, nums, fills)
    for tenure in {"Tenure", "tenure"} & set(out.columns if remove_outliers else ()):
        kind = out.schema[tenure].dataType
        out = filter_outliers(out, tenure).withColumn(tenure, col(tenure).cast(kind))  # nothing is missing any more
    if codes is None:
        codes = codes_as_dict(fit_ordinal(out))
    out = apply_ordinal(out, codes)
    return out, fills, codes


# ---------------------------------------------------------------- jobs


def drop_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Telco extract without its id and snapshot columns."""
    return drop_columns(read_table(spark, root, TELCO.table))


def select_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Each column of the e-commerce table with its position and kind (numeric or categorical)."""
    return select_by_type(read_table(spark, root, ECOM.table))


def encode_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Telco label as 0/1 ('No'/'Yes'), with the customer id and snapshot month."""
    df = read_table(spark, root, TELCO.table, ["customerID", "UpdatedAt", "Churn"])
    return encode_label(df).select("customerID", "UpdatedAt", F.col("Churn").cast("int").alias("Churn"))


def impute_median_job(spark: SparkSession, root: str) -> DataFrame:
    """CustomerID and every numeric column that had missing values, filled."""
    df = read_table(spark, root, ECOM.table)
    nums = numeric_columns(df, ("CustomerID",))
    stats = median_fill_values(df, nums)
    fills = {c: s["median"] for c, s in stats.items() if s["n_missing"] > 0}
    return impute_median(df, nums, fills).select("CustomerID", *[col(c) for c in nums if c in fills])


def impute_median_approx(df: DataFrame, columns: list[str] | None = None, rank_error: float = 0.001) -> DataFrame:
    """(column, n_missing, n_present, fill_value) with a sketch median.

    ``percentile_approx`` keeps a bounded summary per column, so the fill
    value is found without holding every distinct value; its rank lies within
    ``rank_error * n_present`` of the true median rank.
    """
    if columns is None:
        columns = numeric_columns(df)
    accuracy = int(max(1, round(1.0 / rank_error)))
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.count_if(is_missing(df, c)).alias("n_missing"),
            F.count(present(df, c)).alias("n_present"),
            F.percentile_approx(present(df, c).cast("double"), 0.5, accuracy * 10).alias("fill_value"),
        )
        for c in columns
    ]
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*").where("n_missing > 0")


def impute_median_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median fill values for the numeric e-commerce columns that have gaps."""
    return impute_median_approx(read_table(spark, root, ECOM.table))


def iqr_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile outlier bounds of every numeric e-commerce feature."""
    return iqr_bounds(read_table(spark, root, ECOM.table))


def stddev_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean plus or minus three standard deviations per numeric e-commerce feature."""
    return stddev_bounds(read_table(spark, root, ECOM.table))


def filter_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose median-filled tenure lies inside the wide 5-95% whisker bounds."""
    return filter_outliers(read_table(spark, root, ECOM.table, ["CustomerID", "Tenure"]))


def rows_retained_job(spark: SparkSession, root: str) -> DataFrame:
    """How many customers the tenure outlier filter keeps, out of all."""
    return rows_retained(read_table(spark, root, ECOM.table, ["Tenure"]))


def fit_ordinal_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal codes of every category of the e-commerce table."""
    return fit_ordinal(read_table(spark, root, ECOM.table))


def apply_ordinal_job(spark: SparkSession, root: str) -> DataFrame:
    """The e-commerce categories replaced by their codes, per customer row."""
    df = read_table(spark, root, ECOM.table)
    strings = string_columns(df)
    return apply_ordinal(df.select("CustomerID", *strings), fit_ordinal(df))


def filter_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers who churned."""
    return filter_class(read_table(spark, root, ECOM.table, ["CustomerID", "Churn"]), 1)


def perturb_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Gender overwritten by a seeded per-customer draw, for what-if drift checks."""
    return perturb_column(read_table(spark, root, ECOM.table, ["CustomerID", "Gender"])).select(
        "CustomerID", F.col("Gender").cast("int").alias("Gender")
    )


def assemble_features(prepared: DataFrame, feature_columns: list[str], label: str = "Churn", key: str = "CustomerID") -> DataFrame:
    """(key, label, features array<double>) from a prepared table."""
    label_col = col(label).cast("double") if label in prepared.columns else F.lit(None).cast("double")
    return prepared.select(
        col(key), label_col.alias("label"), F.array(*[col(c).cast("double") for c in feature_columns]).alias("features")
    )


def assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepared e-commerce rows as (CustomerID, label, feature array)."""
    df = read_table(spark, root, ECOM.table)
    prepared, _, _ = prepare(df, drop=())
    return assemble_features(prepared, ECOM.feature_columns)


def preprocess_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepared e-commerce table; the fitted medians and codes are stored."""
    from churnkit.operators.stages import save_preparation
    from churnkit.session import new_work_dir

    df = read_table(spark, root, ECOM.table)
    prepared, fills, codes = prepare(df)
    save_preparation(spark, new_work_dir(spark, "preparation") + "/dataset=1", fills, codes)
    return prepared


def telco_snapshot_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per telco customer from their latest snapshot."""
    return training_rows(spark, root, TELCO)


def prepare_telco_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepared telco customers without tenure outliers; the fitted medians and codes are stored."""
    from churnkit.operators.stages import save_preparation
    from churnkit.session import new_work_dir

    prepared, fills, codes = prepare(training_rows(spark, root, TELCO), drop=("UpdatedAt",), remove_outliers=True)
    save_preparation(spark, new_work_dir(spark, "preparation") + "/dataset=2", fills, codes, TELCO)
    return prepared


# ---------------------------------------------------------------- reference SQL (DuckDB)

TELCO_SNAPSHOT_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY UpdatedAt DESC) AS rn FROM telco_customers) WHERE rn = 1
"""

PREPARE_TELCO_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY UpdatedAt DESC) AS rn FROM telco_customers) WHERE rn = 1),
n AS (SELECT * REPLACE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
                        CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END AS TotalCharges) FROM l),
m AS (SELECT median(MonthlyCharges) AS mc, median(TotalCharges) AS tc, quantile_cont(tenure, 0.05) AS a, quantile_cont(tenure, 0.95) AS b FROM n),
k AS (SELECT n.* REPLACE (coalesce(MonthlyCharges, mc) AS MonthlyCharges, coalesce(TotalCharges, tc) AS TotalCharges)
      FROM n, m WHERE tenure BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))
SELECT customerID, (dense_rank() OVER (ORDER BY gender) - 1)::DOUBLE AS gender, (dense_rank() OVER (ORDER BY SeniorCitizen) - 1)::DOUBLE AS SeniorCitizen,
       (dense_rank() OVER (ORDER BY Partner) - 1)::DOUBLE AS Partner, tenure, (dense_rank() OVER (ORDER BY PhoneService) - 1)::DOUBLE AS PhoneService,
       (dense_rank() OVER (ORDER BY StreamingTV) - 1)::DOUBLE AS StreamingTV, (dense_rank() OVER (ORDER BY InternetService) - 1)::DOUBLE AS InternetService,
       (dense_rank() OVER (ORDER BY PaperlessBilling) - 1)::DOUBLE AS PaperlessBilling, MonthlyCharges, TotalCharges,
       CASE Churn WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END::INTEGER AS Churn
FROM k
"""

DROP_COLUMNS_SQL = """
SELECT gender, SeniorCitizen, Partner, tenure, PhoneService, StreamingTV, InternetService,
       PaperlessBilling, MonthlyCharges, TotalCharges, Churn
FROM telco_customers
"""

ENCODE_LABEL_SQL = """
SELECT customerID, UpdatedAt,
       CASE Churn WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END::INTEGER AS Churn
FROM telco_customers
"""

IMPUTE_MEDIAN_SQL = """
WITH t AS (
  SELECT CustomerID,
         CASE WHEN isnan(Tenure) THEN NULL ELSE Tenure END AS Tenure,
         CASE WHEN isnan(WarehouseToHome) THEN NULL ELSE WarehouseToHome END AS WarehouseToHome,
         CASE WHEN isnan(HourSpendOnApp) THEN NULL ELSE HourSpendOnApp END AS HourSpendOnApp,
         CASE WHEN isnan(OrderAmountHikeFromlastYear) THEN NULL ELSE OrderAmountHikeFromlastYear END AS OrderAmountHikeFromlastYear,
         CASE WHEN isnan(CouponUsed) THEN NULL ELSE CouponUsed END AS CouponUsed,
         CASE WHEN isnan(OrderCount) THEN NULL ELSE OrderCount END AS OrderCount,
         CASE WHEN isnan(DaySinceLastOrder) THEN NULL ELSE DaySinceLastOrder END AS DaySinceLastOrder
  FROM ecom_customers
), m AS (
  SELECT quantile_cont(Tenure, 0.5) AS Tenure, quantile_cont(WarehouseToHome, 0.5) AS WarehouseToHome,
         quantile_cont(HourSpendOnApp, 0.5) AS HourSpendOnApp,
         quantile_cont(OrderAmountHikeFromlastYear, 0.5) AS OrderAmountHikeFromlastYear,
         quantile_cont(CouponUsed, 0.5) AS CouponUsed, quantile_cont(OrderCount, 0.5) AS OrderCount,
         quantile_cont(DaySinceLastOrder, 0.5) AS DaySinceLastOrder
  FROM t
)
SELECT t.CustomerID,
       coalesce(t.Tenure, m.Tenure) AS Tenure,
       coalesce(t.WarehouseToHome, m.WarehouseToHome) AS WarehouseToHome,
       coalesce(t.HourSpendOnApp, m.HourSpendOnApp) AS HourSpendOnApp,
       coalesce(t.OrderAmountHikeFromlastYear, m.OrderAmountHikeFromlastYear) AS OrderAmountHikeFromlastYear,
       coalesce(t.CouponUsed, m.CouponUsed) AS CouponUsed,
       coalesce(t.OrderCount, m.OrderCount) AS OrderCount,
       coalesce(t.DaySinceLastOrder, m.DaySinceLastOrder) AS DaySinceLastOrder
FROM t, m
"""

_NUM_EXCEPT_KEY_LABEL = [
    "Tenure", "CityTier", "WarehouseToHome", "HourSpendOnApp", "NumberOfDeviceRegistered", "SatisfactionScore",
    "NumberOfAddress", "Complain", "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder",
    "CashbackAmount",
]


def _long_values_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM ecom_customers"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


IQR_BOUNDS_SQL = f"""
WITH v AS ({_long_values_sql(_NUM_EXCEPT_KEY_LABEL)}),
q AS (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY "column")
SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

STDDEV_BOUNDS_SQL = f"""
WITH v AS ({_long_values_sql(_NUM_EXCEPT_KEY_LABEL)}),
s AS (SELECT "column", avg(v) AS mean, stddev_samp(v) AS std FROM v GROUP BY "column")
SELECT "column", mean, std, mean - 3 * std AS lower, mean + 3 * std AS upper FROM s
"""

_TENURE_BOUNDS_SQL = """
WITH t AS (SELECT CustomerID, CASE WHEN isnan(Tenure) THEN NULL ELSE Tenure END AS Tenure FROM ecom_customers),
m AS (SELECT quantile_cont(Tenure, 0.5) AS med FROM t),
f AS (SELECT CustomerID, coalesce(Tenure, med) AS Tenure FROM t, m),
q AS (SELECT quantile_cont(Tenure, 0.05) AS q05, quantile_cont(Tenure, 0.95) AS q95 FROM f),
b AS (SELECT q05 - 1.5 * (q95 - q05) AS lo, q95 + 1.5 * (q95 - q05) AS hi FROM q)
"""

FILTER_OUTLIERS_SQL = _TENURE_BOUNDS_SQL + """
SELECT f.CustomerID, f.Tenure FROM f, b WHERE f.Tenure BETWEEN b.lo AND b.hi
"""

ROWS_RETAINED_SQL = _TENURE_BOUNDS_SQL + """
SELECT count(*) AS rows_in, count(*) FILTER (WHERE f.Tenure BETWEEN b.lo AND b.hi) AS rows_kept,
       round_even(100.0 * count(*) FILTER (WHERE f.Tenure BETWEEN b.lo AND b.hi) / count(*), 2) AS pct_kept
FROM f, b
"""

_STRING_COLUMNS = ["PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus"]

FIT_ORDINAL_SQL = "WITH d AS (" + "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM ecom_customers WHERE {c} IS NOT NULL" for c in _STRING_COLUMNS
) + """)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS code FROM d
"""

APPLY_ORDINAL_SQL = "WITH " + ",\n".join(
    f"c_{c} AS (SELECT value, (row_number() OVER (ORDER BY value) - 1)::DOUBLE AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM ecom_customers WHERE {c} IS NOT NULL))"
    for c in _STRING_COLUMNS
) + "\nSELECT e.CustomerID, " + ", ".join(f"c_{c}.code AS {c}" for c in _STRING_COLUMNS) + "\nFROM ecom_customers e\n" + "\n".join(
    f"JOIN c_{c} ON e.{c} = c_{c}.value" for c in _STRING_COLUMNS
)

FILTER_CLASS_SQL = "SELECT CustomerID, Churn FROM ecom_customers WHERE Churn = 1"

PERTURB_COLUMN_SQL = """
SELECT CustomerID,
       ([0, 0, 0, 1])[(('0x' || substr(md5('42:' || CustomerID::VARCHAR), 1, 15))::BIGINT % 4) + 1]::INTEGER AS Gender
FROM ecom_customers
"""



def _prepared_select_sql(with_key: bool) -> str:
    """DuckDB select list of the prepared e-commerce table: NaN as null,
    exact medians for doubles, code-point ordinal codes for text."""
    doubles = [f.name for f in ECOM.schema.fields if isinstance(f.dataType, T.DoubleType)]
    strings = [f.name for f in ECOM.schema.fields if isinstance(f.dataType, T.StringType)]
    ctes = [
        "t AS (SELECT " + ", ".join(
            (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in doubles else c) for c in ECOM.columns
        ) + " FROM ecom_customers)",
        "m AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in doubles) + " FROM t)",
    ]
    ctes += [
        f"c_{c} AS (SELECT value, (row_number() OVER (ORDER BY value) - 1)::DOUBLE AS code "
        f"FROM (SELECT DISTINCT {c} AS value FROM t WHERE {c} IS NOT NULL))"
        for c in strings
    ]
    cols = []
    for c in ECOM.columns:
        if c == "CustomerID" and not with_key:
            continue
        if c in doubles:
            cols.append(f"coalesce(t.{c}, m.{c}) AS {c}")
        elif c in strings:
            cols.append(f"c_{c}.code AS {c}")
        else:
            cols.append(f"t.{c}")
    joins = " ".join(f"JOIN c_{c} ON t.{c} = c_{c}.value" for c in strings)
    return "WITH " + ",\n".join(ctes) + "\nSELECT " + ", ".join(cols) + f"\nFROM t CROSS JOIN m {joins}"


PREPROCESS_SQL = _prepared_select_sql(with_key=False)

ASSEMBLE_FEATURES_SQL = (
    "WITH p AS (" + _prepared_select_sql(with_key=True) + ")\nSELECT CustomerID, Churn::DOUBLE AS label, ["
    + ", ".join(f"{c}::DOUBLE" for c in ECOM.feature_columns) + "] AS features FROM p"
)

SELECT_BY_TYPE_SQL = """
SELECT column_name AS "column", (ordinal_position - 1)::INTEGER AS position,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT', 'HUGEINT') OR data_type LIKE 'DECIMAL%'
            THEN 'numeric' ELSE 'categorical' END AS kind
FROM information_schema.columns WHERE table_name = 'ecom_customers'
"""
