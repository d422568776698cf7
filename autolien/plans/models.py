"""Financing propensity: the probability that a registration is pledged or
leased, learned from brand, segment, fuel, department and owner type.

A Spark ML pipeline (string indexing, one-hot encoding, logistic
regression) is fitted on a deterministic four-in-five split of the rows
(by a hash of the sheet file and row, so reruns and repartitioning give the
same split) and scores every registration.  Training is distributed
L-BFGS over the cached feature rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.functions import brand_canonical, flag_is

FEATURES = ("brand", "segment", "fuel", "department", "owner_type")
MISSING = "(missing)"
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def propensity_rows(registrations: DataFrame) -> DataFrame:
    """Feature and label columns per registration row, plus the split."""
    cols = {
        "brand": brand_canonical("brand"),
        "segment": F.upper("segment"),
        "fuel": F.upper("fuel"),
        "department": F.upper("department"),
        "owner_type": F.upper("owner_type"),
    }
    bucket = F.pmod(F.xxhash64("source_file", "source_row"), F.lit(HOLDOUT_BUCKETS))
    return registrations.select(
        "source_file", "source_row", "vehicle_id",
        *[F.coalesce(expr, F.lit(MISSING)).alias(f"f_{name}") for name, expr in cols.items()],
        F.when(flag_is("pledge1") | flag_is("leasing"), 1.0).otherwise(0.0).alias("label"),
        F.when(bucket == 0, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    names = [f"f_{n}" for n in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=[f"{n}_idx" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}_idx" for n in names], outputCols=[f"{n}_vec" for n in names],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{n}_vec" for n in names], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def fit_propensity(rows: DataFrame, **params) -> PipelineModel:
    train = rows.where(F.col("split") == "train").persist()
    model = propensity_pipeline(**params).fit(train)
    train.unpersist()
    return model


def score_propensity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("source_file", "source_row", "vehicle_id",
                         F.col("f_brand").alias("brand"), "split",
                         F.col("label").cast("int").alias("financed"),
                         vector_to_array("probability")[1].alias("propensity"))


def financing_propensity_model(registrations: DataFrame) -> DataFrame:
    """Every registration with its financed label (0/1), split and the fitted
    probability of being financed."""
    rows = propensity_rows(registrations)
    return score_propensity(fit_propensity(rows), rows)
