"""Tier classifier: multinomial logistic regression over merchant demographics.

An MLlib pipeline, trained and applied as distributed DataFrame work:
NULL categories become their own value, unseen categories get the
indexers' kept bucket, a NULL age takes the mean training age, labels are
indexed alphabetically, and there is no regularisation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("gender", "state", "country", "traffic_source")
NUMERIC = ("age",)
LABEL = "account_tier"
NULL_CATEGORY = "<null>"
# Age bands let the linear model follow tiers that rise and fall with age.
AGE_SPLITS = [-float("inf"), 18.0, 30.0, 40.0, 50.0, 60.0, float("inf")]


def prepare_features(df: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY)).alias(f"{c}_cat") for c in CATEGORICAL]
    return df.select("*", *cols, F.col("age").cast("double").alias("age_num"))


def build_pipeline(max_iter: int = 200) -> Pipeline:
    cats = [f"{c}_cat" for c in CATEGORICAL]
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        Imputer(inputCols=["age_num"], outputCols=["age_filled"], strategy="mean"),
        Bucketizer(splits=AGE_SPLITS, inputCol="age_filled", outputCol="age_band_idx"),
        StringIndexer(inputCols=cats, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=[*indexed, "age_band_idx"], outputCols=[*encoded, "age_band_vec"],
                      handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=["age_filled", *encoded, "age_band_vec"], outputCol="features"),
        StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(family="multinomial", regParam=0.0, elasticNetParam=0.0, maxIter=max_iter,
                           featuresCol="features", labelCol="label"),
    ]
    return Pipeline(stages=stages)


def train(rows: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with a non-NULL label; they are persisted, as the stages read them several times."""
    prepared = prepare_features(rows.where(F.col(LABEL).isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline().fit(prepared)
    finally:
        prepared.unpersist()


def labels(model: PipelineModel) -> list[str]:
    return list(model.stages[5].labels)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Pass `keep` through and add the predicted tier and (label, prob) pairs in label order."""
    names = labels(model)
    scored = model.transform(prepare_features(rows))
    probs = vector_to_array(F.col("probability"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(len(names) - 1)),
        lambda i: F.struct(F.element_at(F.array(*[F.lit(n) for n in names]), i + 1).alias("label"),
                           F.element_at(probs, i + 1).alias("prob")),
    )
    predicted = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    return scored.select(*keep, predicted.alias("predicted_account_tier"),
                         pairs.alias("predicted_account_tier_probs"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
