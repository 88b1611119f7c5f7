"""Scoring requests: parsing, routing by shape, validation and fallback.

Validity is decided with expressions before any model runs, so one bad
request never fails a batch: a body is valid for a dataset when it is a JSON
object holding every feature field of that dataset, numbers as JSON numbers
or null, and categories as strings seen in the training table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import records as R
from churnkit.functions.columns import col
from churnkit.spec import ECOM, TELCO, DatasetSpec, read_table

REQUESTS_TABLE = "score_requests"

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# Category lists up to this many values per table are inlined into the plan;
# larger ones are checked with a join.
INLINE_CATEGORIES_LIMIT = 10000

ENDPOINT_DATASET = {"/v1/predict": 1, "/v2/predict": 2}


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REQUESTS_TABLE)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (retries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def route_by_shape(requests: DataFrame) -> DataFrame:
    v = R.parse(F.col("body"))
    n = R.key_count(v).cast("int")
    return requests.select("request_id", n.alias("n_keys"), R.route_dataset(n).alias("dataset"))


def parse_records(requests: DataFrame, spec: DatasetSpec = ECOM) -> DataFrame:
    """Typed rows from bodies that are JSON objects of more than 13 keys."""
    v = R.parse(F.col("body"))
    objs = requests.select("request_id", v.alias("_v"), R.key_count(v).alias("_k")).where(F.col("_k") > 13)
    return objs.select("request_id", *R.typed_record(F.col("_v"), spec.schema))


def to_records(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Typed rows back to flat JSON objects, null fields kept."""
    return rows.select(F.to_json(F.struct(*[col(c) for c in columns]), {"ignoreNullFields": "false"}).alias("body"))


def known_categories(customers: DataFrame, columns: list[str], limit: int = INLINE_CATEGORIES_LIMIT) -> dict[str, list[str]] | None:
    """Distinct values per category column, or None when there are too many
    to inline (the caller then checks membership with a join)."""
    if not columns:
        return {}
    long = customers.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), col(c).alias("v")) for c in columns])).alias("s")).select("s.*")
    distinct = long.where(F.col("v").isNotNull()).distinct()
    if distinct.limit(limit + 1).count() > limit:
        return None
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        out[r["c"]].append(r["v"])
    return out


def category_flags(requests_v: DataFrame, spec: DatasetSpec, customers: DataFrame, prefix: str) -> DataFrame:
    """Adds ``<prefix><field>`` flags: whether each category field of the body
    is a value of that column in ``customers``. A join against the distinct
    (field, value) pairs, for category lists too large to inline; request_id
    must be unique in ``requests_v`` (which carries the parsed body ``_v``)."""
    fields = spec.string_features
    cells = [F.struct(F.lit(f).alias("field"), F.try_variant_get(F.col("_v"), f"$['{f}']", "string").alias("value")) for f in fields]
    asked = requests_v.select("request_id", F.explode(F.array(*cells)).alias("s")).select("request_id", "s.field", "s.value").where(F.col("value").isNotNull())
    table = customers.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), col(f).alias("value")) for f in fields])).alias("s")).select("s.*")
    known = table.where(F.col("value").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    flags = asked.join(known, ["field", "value"], "left").groupBy("request_id").agg(
        *[F.max(F.when(F.col("field") == f, F.coalesce(F.col("_hit"), F.lit(False)))).alias(f"{prefix}{f}") for f in fields]
    )
    return requests_v.join(flags, "request_id", "left")


def field_problems(v: Column, spec: DatasetSpec, categories: dict) -> Column:
    """NULL when the body is valid for ``spec``, else the first problem found.

    ``categories`` maps each category field to its allowed values (inlined),
    or to a boolean column computed by ``category_flags``.
    """
    checks = [F.when(~R.is_object(v), F.lit("body is not a JSON object"))]
    for f in spec.feature_fields:
        k = R.field_kind(v, f.name)
        if isinstance(f.dataType, T.StringType):
            text = F.try_variant_get(v, f"$['{f.name}']", "string")
            allowed = categories.get(f.name, [])
            if isinstance(allowed, Column):
                known = F.coalesce(allowed, F.lit(False))
            else:
                known = F.array_contains(F.array(*[F.lit(x) for x in allowed]), text) if allowed else F.lit(False)
            checks.append(F.when(k.isNull(), F.lit(f"missing field {f.name}")))
            checks.append(F.when(k != "STRING", F.lit(f"{f.name} is not a string")))
            checks.append(F.when(~known, F.concat(F.lit(f"unknown {f.name} "), F.coalesce(text, F.lit("")))))
        else:
            checks.append(F.when(k.isNull(), F.lit(f"missing field {f.name}")))
            checks.append(F.when(~(R.is_number_kind(k) | (k == "VOID")), F.lit(f"{f.name} is not a number")))
    return F.coalesce(*checks)


def target_dataset(endpoint: Column, v: Column) -> Column:
    """1 for /v1/predict, 2 for /v2/predict, else by the body's shape."""
    by_shape = R.route_dataset(R.key_count(v))
    return F.when(endpoint == "/v1/predict", F.lit(1)).when(endpoint == "/v2/predict", F.lit(2)).otherwise(by_shape)


def with_validity(requests: DataFrame, cats1: dict | None, cats2: dict | None, customers1: DataFrame | None = None,
                  customers2: DataFrame | None = None) -> DataFrame:
    """Adds _v (variant), target, problem1, problem2, dataset, fallback, rejected, reason.

    Category lists given as None are checked with a join against
    ``customers1`` / ``customers2`` instead of being inlined.
    """
    v = R.parse(F.col("body"))
    out = requests.withColumn("_v", v)
    if cats1 is None:
        out = category_flags(out, ECOM, customers1, "_k1_")
        cats1 = {f: F.col(f"_k1_{f}") for f in ECOM.string_features}
    if cats2 is None:
        out = category_flags(out, TELCO, customers2, "_k2_")
        cats2 = {f: F.col(f"_k2_{f}") for f in TELCO.string_features}
    out = out.withColumn("target", target_dataset(F.col("endpoint"), F.col("_v")).cast("int"))
    out = out.withColumn("problem1", field_problems(F.col("_v"), ECOM, cats1))
    out = out.withColumn("problem2", field_problems(F.col("_v"), TELCO, cats2))
    ok1, ok2 = F.col("problem1").isNull(), F.col("problem2").isNull()
    t = F.col("target")
    ok_target = F.when(t == 1, ok1).otherwise(ok2)
    ok_other = F.when(t == 1, ok2).otherwise(ok1)
    dataset = F.when(ok_target, t).when(ok_other, 3 - t).cast("int")
    out = out.withColumn("dataset", dataset)
    out = out.withColumn("fallback", F.when(F.col("dataset").isNotNull(), F.col("dataset") != t))
    out = out.withColumn("rejected", F.col("dataset").isNull())
    first_problem = F.when(t == 1, F.col("problem1")).otherwise(F.col("problem2"))
    reason = F.when(F.col("rejected"), F.concat(F.lit("invalid for both datasets: "), F.coalesce(first_problem, F.lit("unknown"))))
    helper = [c for c in out.columns if c.startswith("_k1_") or c.startswith("_k2_")]
    return out.withColumn("reason", reason).drop(*helper)


def categories_for(spark: SparkSession, root: str, limit: int = INLINE_CATEGORIES_LIMIT) -> tuple[dict | None, dict | None]:
    """Inline category lists per dataset, or None where a list exceeds ``limit``."""
    c1 = known_categories(read_table(spark, root, ECOM.table), ECOM.string_features, limit)
    c2 = known_categories(read_table(spark, root, TELCO.table), TELCO.string_features, limit)
    return c1, c2


# ---------------------------------------------------------------- jobs


def route_by_shape_job(spark: SparkSession, root: str) -> DataFrame:
    """The dataset each request goes to by the number of fields in its body."""
    return route_by_shape(distinct_requests(read_requests(spark, root)))


def parse_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed e-commerce rows from the request bodies."""
    return parse_records(read_requests(spark, root))


def fallback_or_reject_job(spark: SparkSession, root: str) -> DataFrame:
    """Each request's target dataset, the dataset it is valid for, and rejections."""
    c1, c2 = categories_for(spark, root)
    reqs = distinct_requests(read_requests(spark, root))
    out = with_validity(reqs, c1, c2, read_table(spark, root, ECOM.table), read_table(spark, root, TELCO.table))
    return out.select("request_id", "target", "dataset", "fallback", "rejected", "reason")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROUTE_BY_SHAPE_SQL = """
WITH r AS (SELECT DISTINCT request_id, body FROM score_requests),
o AS (SELECT request_id, len(json_keys(body))::INTEGER AS n FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT r.request_id, o.n AS n_keys, CASE WHEN o.n <= 13 THEN 2 ELSE 1 END AS dataset
FROM r LEFT JOIN o USING (request_id)
"""


def _typed_sql(name: str, dtype: T.DataType) -> str:
    path = f"'$.\"{name}\"'"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT') THEN json_extract(body, {path})::BIGINT END AS {name}"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(body, {path})::DOUBLE END AS {name}"
    return f"CASE WHEN json_type(body, {path}) = 'VARCHAR' THEN json_extract_string(body, {path}) END AS {name}"


PARSE_RECORDS_SQL = "WITH o AS (SELECT request_id, body FROM score_requests WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 13)\nSELECT request_id, " + ", ".join(
    _typed_sql(f.name, f.dataType) for f in ECOM.schema.fields
) + " FROM o"


def _valid_sql(spec: DatasetSpec) -> str:
    conds = []
    for f in spec.feature_fields:
        path = f"'$.\"{f.name}\"'"
        if isinstance(f.dataType, T.StringType):
            conds.append(
                f"coalesce(json_type(body, {path}) = 'VARCHAR' AND json_extract_string(body, {path}) IN "
                f"(SELECT DISTINCT {f.name} FROM {spec.table} WHERE {f.name} IS NOT NULL), false)"
            )
        else:
            conds.append(f"coalesce(json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)")
    return " AND ".join(conds)


FALLBACK_OR_REJECT_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, endpoint, body FROM score_requests),
o AS (SELECT request_id, len(json_keys(body)) AS n, ({_valid_sql(ECOM)}) AS ok1, ({_valid_sql(TELCO)}) AS ok2
      FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
t AS (SELECT r.request_id,
             CASE WHEN r.endpoint = '/v1/predict' THEN 1 WHEN r.endpoint = '/v2/predict' THEN 2
                  WHEN o.n <= 13 THEN 2 ELSE 1 END AS target,
             coalesce(o.ok1, false) AS ok1, coalesce(o.ok2, false) AS ok2
      FROM r LEFT JOIN o USING (request_id)),
d AS (SELECT request_id, target::INTEGER AS target,
             (CASE WHEN (target = 1 AND ok1) OR (target = 2 AND ok2) THEN target
                   WHEN (target = 1 AND ok2) OR (target = 2 AND ok1) THEN 3 - target END)::INTEGER AS dataset FROM t)
SELECT request_id, target, dataset, CASE WHEN dataset IS NOT NULL THEN dataset <> target END AS fallback,
       dataset IS NULL AS rejected
FROM d
"""
