"""Churn labels, the train/test split, features and the boosted-tree model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHURN_DAYS = 60
FEATURES = ("recency_days", "frequency", "monetary")
# Boosted-tree settings of the churn model: depth, learning rate and rounds.
GBT_DEPTH = 5
GBT_RATE = 0.1
GBT_ROUNDS = 100
SPLIT_SEED = 42
TEST_SHARE = 0.2

_HASH_SPACE = 1 << 53


def churn_label(c360: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """``churned`` is 1 when the last order is more than ``days`` old; NULL gives 0."""
    return c360.select(
        "customer_id",
        "recency_days",
        F.when(F.col("recency_days") > days, 1).otherwise(0).cast("int").alias("churned"),
    )


def split_unit(key: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) that depends only on the seed and the key."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("long"))
    return F.pmod(h, F.lit(_HASH_SPACE)).cast("double") / F.lit(float(_HASH_SPACE))


def split_sides(
    df: DataFrame, key: str = "customer_id", test: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``side`` ('train' or 'test') from a seeded hash of the key.

    The side never depends on partitioning, run or which other keys exist,
    and costs no shuffle.  The split is not stratified.
    """
    return df.withColumn("side", F.when(split_unit(key, seed) < test, "test").otherwise("train"))


def feature_frame(df: DataFrame, features=FEATURES) -> DataFrame:
    """Features as doubles with NULL read as 0."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features})


def churn_pipeline(
    depth: int = GBT_DEPTH, rate: float = GBT_RATE, rounds: int = GBT_ROUNDS, seed: int = SPLIT_SEED
) -> Pipeline:
    """Feature vector plus gradient-boosted trees with logistic loss."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")
    gbt = GBTClassifier(
        labelCol="churned",
        featuresCol="features",
        maxDepth=depth,
        stepSize=rate,
        maxIter=rounds,
        lossType="logistic",
        seed=seed,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, gbt])


def score(model: PipelineModel, df: DataFrame, out: str = "churn_probability") -> DataFrame:
    """Append the model's probability of class 1."""
    scored = model.transform(feature_frame(df))
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def cutoff_features(
    valid: DataFrame, cutoff: dt.date, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Leak-free rows: RFM from lines before ``cutoff``; churned = no line in
    the ``horizon_days`` days from the cutoff on."""
    c = F.lit(cutoff).cast("date")
    end = F.date_add(c, horizon_days - 1)
    before = F.col("event_date") < c
    after = (F.col("event_date") >= c) & (F.col("event_date") <= end)
    agg = valid.groupBy("customer_id").agg(
        F.max(F.when(before, F.col("event_date"))).alias("_last"),
        F.count_if(before).alias("frequency"),
        F.sum(F.when(before, F.col("total"))).alias("monetary"),
        F.count_if(after).alias("_next"),
    )
    return agg.where(F.col("_last").isNotNull()).select(
        "customer_id",
        F.datediff(c, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        F.when(F.col("_next") > 0, 0).otherwise(1).cast("int").alias("churned"),
    )
