"""Late-delivery risk: a logistic regression learned from the Silver orders.

Features are the shipping mode, the scheduled shipping days, the market and
the item quantity of each order's first line; the label is the order's
late-delivery flag. Orders are split deterministically by a hash of the
order id, so a fifth of them are held out and scored as new orders. Training
and scoring run on the executors through Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from martforge.sources.tables import write_overwrite

CATEGORICAL = ("shipping_mode", "market")
NUMERIC = ("days_for_shipment_scheduled", "order_item_quantity")
LABEL = "late_delivery_risk"

# One order in this many is held out for scoring.
HOLDOUT_EVERY = 5


def model_frame(silver_orders: DataFrame) -> DataFrame:
    """Features, label and a deterministic train/holdout flag per order."""
    return silver_orders.select(
        "order_id", *CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.col(LABEL).cast("double").alias("label"),
        (F.pmod(F.xxhash64("order_id"), F.lit(HOLDOUT_EVERY)) == 0).alias("holdout"))


def build_pipeline() -> MLPipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return MLPipeline(stages=[*indexers, encoder, imputer, assembler, model])


def train(frame: DataFrame) -> PipelineModel:
    training = frame.where(~F.col("holdout") & F.col("label").isNotNull())
    return build_pipeline().fit(training)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Late-delivery probability and predicted flag per order."""
    scored = model.transform(orders)
    return scored.select(
        "order_id", *CATEGORICAL, *NUMERIC,
        F.col("label").cast("long").alias(LABEL),
        vector_to_array("probability")[1].alias("late_probability"),
        F.col("prediction").cast("long").alias("predicted_late"))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Store the fitted model and return the stored copy.

    The stored copy carries no training summary, which would otherwise tie
    the model to the session that fitted it when its scoring functions are
    shipped to executors.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def late_delivery_risk(silver_orders: DataFrame, root: str) -> DataFrame:
    """Train on four fifths of the orders, store the model and score the held-out fifth.

    The features are stored first, below ``root`` like the model: training reads
    them many times.
    """
    write_overwrite(model_frame(silver_orders), f"{root}/features")
    frame = silver_orders.sparkSession.read.parquet(f"{root}/features")
    return score(save_and_reload(train(frame), f"{root}/model"), frame.where(F.col("holdout")))


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the predicted flag, and of always predicting the majority class, on labelled rows."""
    labelled = scored.where(F.col(LABEL).isNotNull())
    return labelled.agg(
        F.avg((F.col("predicted_late") == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col(LABEL).cast("double")), 1 - F.avg(F.col(LABEL).cast("double"))).alias("majority_rate"),
        F.count(F.lit(1)).alias("scored"))
