"""Typed access to flat JSON request bodies and logged records.

A body is parsed once into a VARIANT (``try_parse_json``: malformed text gives
NULL instead of failing the batch). Fields are then read by exact key, and
their JSON type is checked with ``schema_of_variant`` so that, for example, a
quoted "NaN" never becomes a number and a number never becomes a category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.spec import TELCO_MAX_KEYS

# JSON integer literals parse to one of these variant types.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def kind(v: Column) -> Column:
    """Variant type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object, False for other JSON, NULL for unparseable text."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def key_count(v: Column) -> Column:
    """Number of top-level keys of a JSON object, else NULL."""
    return F.when(is_object(v), F.size(F.try_variant_get(v, "$", "map<string,variant>")))


def route_dataset(n_keys: Column) -> Column:
    """Dataset 2 for at most 13 keys, dataset 1 otherwise (unparseable too)."""
    return F.when(n_keys <= TELCO_MAX_KEYS, F.lit(2)).otherwise(F.lit(1))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_kind(v: Column, name: str) -> Column:
    """JSON type of one field: NULL when the key is absent, VOID for JSON null."""
    return kind(F.try_variant_get(v, _path(name), "variant"))


def is_integer_kind(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES)


def is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def typed_field(v: Column, name: str, dtype: T.DataType) -> Column:
    """One field read strictly by its JSON type; other JSON types give NULL.

    bigint fields take JSON integers, double fields any JSON number, string
    fields JSON strings (text kept exactly).
    """
    k = field_kind(v, name)
    path = _path(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(is_integer_kind(k), F.try_variant_get(v, path, dtype.simpleString()))
    if isinstance(dtype, T.NumericType):
        return F.when(is_number_kind(k), F.try_variant_get(v, path, dtype.simpleString()))
    if isinstance(dtype, T.StringType):
        return F.when(k == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(k == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    raise TypeError(f"unsupported field type {dtype}")


def typed_record(v: Column, schema: T.StructType) -> list[Column]:
    """All fields of a schema, each read strictly by exact key."""
    return [typed_field(v, f.name, f.dataType).alias(f.name) for f in schema.fields]


def label_from_record(v: Column, name: str = "Churn") -> Column:
    """A known 0/1 label: JSON 0 or 1, or the exact text 'No' / 'Yes'; else NULL."""
    k = field_kind(v, name)
    num = F.try_variant_get(v, _path(name), "double")
    text = F.try_variant_get(v, _path(name), "string")
    return (
        F.when(is_number_kind(k) & num.isin(0.0, 1.0), num.cast("int"))
        .when((k == "STRING") & (text == "No"), F.lit(0))
        .when((k == "STRING") & (text == "Yes"), F.lit(1))
    )
