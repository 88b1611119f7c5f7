"""A fitted, persistable preparation stage for MLlib pipelines.

``Preparation`` fits the medians of the numeric features and the ordinal
codes of the category features in two aggregates; ``PreparationModel``
applies them (NaN and null become the stored median; a category becomes its
code as a double; an unseen or missing category fails) and assembles the
feature vector. Both persist their fitted values as JSON params, so
``PipelineModel.save`` / ``load`` round-trips them on any Hadoop file system.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.columns import col, present
from churnkit.operators.clean import codes_as_dict, fit_ordinal, median_fill_values, ordinal_expr
from churnkit.spec import ECOM, DatasetSpec


class _PreparationParams(Params):
    labelName = Param(Params._dummy(), "labelName", "label column of the raw table", TypeConverters.toString)
    numericCols = Param(Params._dummy(), "numericCols", "JSON list of numeric feature columns", TypeConverters.toString)
    stringCols = Param(Params._dummy(), "stringCols", "JSON list of category feature columns", TypeConverters.toString)
    featureOrder = Param(Params._dummy(), "featureOrder", "JSON list of feature columns in vector order", TypeConverters.toString)

    def _init_defaults(self):
        self._setDefault(labelName="Churn", numericCols="[]", stringCols="[]", featureOrder="[]")


class PreparationModel(Model, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable):
    fills = Param(Params._dummy(), "fills", "JSON object: column -> median", TypeConverters.toString)
    codes = Param(Params._dummy(), "codes", "JSON object: column -> values in code order", TypeConverters.toString)

    def __init__(self, labelName="Churn", numericCols="[]", stringCols="[]", featureOrder="[]", fills="{}", codes="{}"):
        super().__init__()
        self._init_defaults()
        self._setDefault(fills="{}", codes="{}")
        self._set(labelName=labelName, numericCols=numericCols, stringCols=stringCols, featureOrder=featureOrder, fills=fills, codes=codes)

    @property
    def feature_columns(self) -> list[str]:
        return json.loads(self.getOrDefault(self.featureOrder))

    @property
    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))

    @property
    def code_values(self) -> dict:
        return json.loads(self.getOrDefault(self.codes))

    def prepared_columns(self, df: DataFrame) -> list:
        """Feature columns as prepared doubles (medians and codes applied)."""
        fills, codes = self.fill_values, self.code_values
        out = []
        for c in self.feature_columns:
            if c in codes:
                out.append(ordinal_expr(col(c), codes[c], c).alias(c))
            else:
                v = present(df, c).cast("double")
                fill = fills.get(c)
                out.append((F.coalesce(v, F.lit(fill).cast("double")) if fill is not None else v).alias(c))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        label = self.getOrDefault(self.labelName)
        if label in df.columns:
            raw = col(label)
            if isinstance(df.schema[label].dataType, T.StringType):
                raw = F.when(raw == "No", 0.0).when(raw == "Yes", 1.0)
            label_col = raw.cast("double")
        else:
            label_col = F.lit(None).cast("double")
        keep = [col(c) for c in df.columns if c not in ("label", "features")]
        temps = [f"_prep_{i}" for i in range(len(self.feature_columns))]
        prepared = df.select(*keep, label_col.alias("label"), *[c.alias(t) for c, t in zip(self.prepared_columns(df), temps)])
        assembler = VectorAssembler(inputCols=temps, outputCol="features", handleInvalid="error")
        return assembler.transform(prepared).drop(*temps)


class Preparation(Estimator, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, labelName="Churn", numericCols="[]", stringCols="[]", featureOrder="[]"):
        super().__init__()
        self._init_defaults()
        self._set(labelName=labelName, numericCols=numericCols, stringCols=stringCols, featureOrder=featureOrder)

    @classmethod
    def for_spec(cls, spec: DatasetSpec = ECOM) -> "Preparation":
        return cls(
            labelName=spec.label, numericCols=json.dumps(spec.numeric_features), stringCols=json.dumps(spec.string_features),
            featureOrder=json.dumps(spec.feature_columns),
        )

    def _fit(self, df: DataFrame) -> PreparationModel:
        return self.fit_parts(df, df)

    def fit_parts(self, median_rows: DataFrame, code_rows: DataFrame) -> PreparationModel:
        """Medians from ``median_rows`` (e.g. the training split), codes from
        ``code_rows`` (e.g. the whole table, so that no category is unseen)."""
        nums = json.loads(self.getOrDefault(self.numericCols))
        strs = json.loads(self.getOrDefault(self.stringCols))
        stats = median_fill_values(median_rows, nums) if nums else {}
        fills = {c: s["median"] for c, s in stats.items()}
        codes = codes_as_dict(fit_ordinal(code_rows, strs)) if strs else {}
        if codes is None:
            raise ValueError("too many category values to store in the preparation")
        for c in strs:
            codes.setdefault(c, [])
        return PreparationModel(
            labelName=self.getOrDefault(self.labelName), numericCols=self.getOrDefault(self.numericCols),
            stringCols=self.getOrDefault(self.stringCols), featureOrder=self.getOrDefault(self.featureOrder),
            fills=json.dumps(fills), codes=json.dumps(codes),
        )


def save_preparation(spark: SparkSession, path: str, fills: dict, codes: dict, spec: DatasetSpec = ECOM) -> PreparationModel:
    """Store fitted medians and codes for scoring as a reloadable stage."""
    model = PreparationModel(
        labelName=spec.label, numericCols=json.dumps(spec.numeric_features), stringCols=json.dumps(spec.string_features),
        featureOrder=json.dumps(spec.feature_columns), fills=json.dumps(fills), codes=json.dumps(codes or {}),
    )
    model.write().overwrite().save(path)
    return model
