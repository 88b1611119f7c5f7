"""Dataset specifications: the two customer tables and the service tables.

Dataset 1 is the e-commerce customer table, dataset 2 the monthly telco
extract. A spec names the key, the label, the columns dropped before
modelling and the declared schema, so that readers never infer types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

# Columns removed before modelling wherever they appear (exact names).
ID_COLUMNS = ("CustomerID", "customerID", "UpdatedAt")

# Requests whose body has at most this many top-level keys belong to dataset 2.
TELCO_MAX_KEYS = 13


@dataclass(frozen=True)
class DatasetSpec:
    number: int
    table: str
    key: str
    label: str
    schema: T.StructType
    dropped: tuple = field(default=ID_COLUMNS)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def feature_fields(self) -> list[T.StructField]:
        """Fields other than ids and the label, in table order."""
        return [f for f in self.schema.fields if f.name not in self.dropped and f.name != self.label]

    @property
    def feature_columns(self) -> list[str]:
        return [f.name for f in self.feature_fields]

    @property
    def string_features(self) -> list[str]:
        return [f.name for f in self.feature_fields if isinstance(f.dataType, T.StringType)]

    @property
    def numeric_features(self) -> list[str]:
        return [f.name for f in self.feature_fields if isinstance(f.dataType, T.NumericType)]


ECOM = DatasetSpec(
    number=1,
    table="ecom_customers",
    key="CustomerID",
    label="Churn",
    schema=T.StructType(
        [
            T.StructField("CustomerID", L),
            T.StructField("Churn", L),
            T.StructField("Tenure", D),
            T.StructField("PreferredLoginDevice", S),
            T.StructField("CityTier", L),
            T.StructField("WarehouseToHome", D),
            T.StructField("PreferredPaymentMode", S),
            T.StructField("Gender", S),
            T.StructField("HourSpendOnApp", D),
            T.StructField("NumberOfDeviceRegistered", L),
            T.StructField("PreferedOrderCat", S),
            T.StructField("SatisfactionScore", L),
            T.StructField("MaritalStatus", S),
            T.StructField("NumberOfAddress", L),
            T.StructField("Complain", L),
            T.StructField("OrderAmountHikeFromlastYear", D),
            T.StructField("CouponUsed", D),
            T.StructField("OrderCount", D),
            T.StructField("DaySinceLastOrder", D),
            T.StructField("CashbackAmount", D),
        ]
    ),
)

TELCO = DatasetSpec(
    number=2,
    table="telco_customers",
    key="customerID",
    label="Churn",
    schema=T.StructType(
        [
            T.StructField("UpdatedAt", L),
            T.StructField("customerID", L),
            T.StructField("gender", S),
            T.StructField("SeniorCitizen", S),
            T.StructField("Partner", S),
            T.StructField("tenure", L),
            T.StructField("PhoneService", S),
            T.StructField("StreamingTV", S),
            T.StructField("InternetService", S),
            T.StructField("PaperlessBilling", S),
            T.StructField("MonthlyCharges", D),
            T.StructField("TotalCharges", D),
            T.StructField("Churn", S),
        ]
    ),
)

SPECS = {1: ECOM, 2: TELCO}


def spec_for(number: int) -> DatasetSpec | None:
    """The spec of a dataset number, or None for an unknown number."""
    return SPECS.get(number)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One stored Parquet table of a data folder; ``columns`` prunes the scan."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_customers(spark: SparkSession, root: str, spec: DatasetSpec = ECOM) -> DataFrame:
    return read_table(spark, root, spec.table)
