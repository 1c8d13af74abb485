"""Supervised models on exam records with Spark ML (distributed fitting and scoring).

Numeric features are imputed with their training mean and paired with a
missing-value indicator; categorical codes are indexed (unseen values get
their own index) and one-hot encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prepare(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    out = df
    for c in numeric:
        v = F.col(c).cast("double")
        out = out.withColumn(f"{c}__num", F.when(~F.isnan(v), v)).withColumn(
            f"{c}__missing", (F.col(f"{c}__num").isNull()).cast("double")
        )
    for c in categorical:
        out = out.withColumn(f"{c}__cat", F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    return out


def _feature_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    stages = []
    if numeric:
        stages.append(
            Imputer(inputCols=[f"{c}__num" for c in numeric], outputCols=[f"{c}__imp" for c in numeric], strategy="mean")
        )
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}__cat" for c in categorical],
                outputCols=[f"{c}__idx" for c in categorical],
                handleInvalid="keep",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}__idx" for c in categorical],
                outputCols=[f"{c}__vec" for c in categorical],
                handleInvalid="keep",
            )
        )
    inputs = [f"{c}__imp" for c in numeric] + [f"{c}__missing" for c in numeric] + [f"{c}__vec" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def fit_predict_regression(
    train: DataFrame, test: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Fit a ridge-regularised linear regression on ``train``; add ``prediction`` to ``test``.

    No rows come back if ``train`` has none to learn from.
    """
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    model = Pipeline(
        stages=[*_feature_stages(numeric, categorical), LinearRegression(featuresCol="features", labelCol=label, regParam=0.01)]
    ).fit(_prepare(train, numeric, categorical))
    return model.transform(_prepare(test, numeric, categorical))


def fit_predict_classifier(
    train: DataFrame, test: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on ``train``; add ``probability_1`` (positive class) to ``test``.

    No rows come back if ``train`` has none to learn from.
    """
    if train.isEmpty():
        return test.withColumn("probability_1", F.lit(None).cast("double")).limit(0)
    model = Pipeline(
        stages=[
            *_feature_stages(numeric, categorical),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50),
        ]
    ).fit(_prepare(train, numeric, categorical))
    scored = model.transform(_prepare(test, numeric, categorical))
    return scored.withColumn("probability_1", vector_to_array("probability")[1])
