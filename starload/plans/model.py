"""Predicting the visa category of an admission from its other fields.

A decision tree from Spark ML, trained on fact rows whose category is known.
Class of admission carries most of the signal; mode, gender and age refine it.
Text fields enter as numbers: how often the training rows with that value have
each category. So they may have any number of values. Training, scoring and
evaluation are distributed Spark jobs; the fitted model is saved under the
shared folder.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.inputs import fact
from starload.session import run_dir, stored

log = logging.getLogger(__name__)

CATEGORIES = (1, 2, 3)
TEXT_FEATURES = ("visa_type", "gender")
NUMBER_FEATURES = ("mode", "age", "month")
COLUMNS = ("admission_number", "visa", *TEXT_FEATURES, *NUMBER_FEATURES)


@dataclass
class VisaModel:
    """A fitted pipeline, the category shares of each text field's values, the
    held-out accuracy and where the model was saved."""
    model: PipelineModel
    shares: dict[str, DataFrame]
    accuracy: float
    path: str | None


def _category_shares(train: DataFrame, column: str) -> DataFrame:
    """The share of each category among the training rows of each value, drawn
    towards equal shares where a value has few rows."""
    even = 1 / len(CATEGORIES)
    return train.groupBy(F.col(column).alias(f"_{column}")).agg(*[
        ((F.count_if(F.col("visa") == c) + even) / (F.count(F.lit(1)) + 1)).alias(f"_{column}_{c}")
        for c in CATEGORIES])


def _features(rows: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    out = rows
    for column, table in shares.items():
        out = out.join(table, F.col(column).eqNullSafe(F.col(f"_{column}")), "left")
    return out.select(
        "admission_number", F.col("visa").cast("double").alias("_label"),
        *[F.coalesce(f"_{t}_{c}", F.lit(1 / len(CATEGORIES))).alias(f"_{t}_{c}") for t in shares for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_{c}") for c in NUMBER_FEATURES])


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"_{t}_{c}" for t in TEXT_FEATURES for c in CATEGORIES] + [f"_{c}" for c in NUMBER_FEATURES],
        outputCol="_features")
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                                  maxDepth=8, seed=7)
    return Pipeline(stages=[assembler, tree])


def train_visa_model(facts: DataFrame, seed: int = 42, train_share: float = 0.8,
                     save_to: str | None = None) -> VisaModel:
    """Fit on about ``train_share`` of the labelled rows, chosen by a hash of the
    admission number, and measure accuracy on the rest. When ``save_to`` is given,
    save the model there and, beside it, the shares (``<save_to>_<field>_shares``)
    and the accuracy (``<save_to>_metrics``)."""
    in_train = F.pmod(F.xxhash64("admission_number", F.lit(seed)), F.lit(10_000)) < int(10_000 * train_share)
    labelled = stored(facts.where(F.col("visa").isin(*CATEGORIES)).select(*COLUMNS, in_train.alias("_train")),
                      "visa_model_rows")
    train, held_out = labelled.where("_train"), labelled.where("not _train")
    shares = {c: stored(_category_shares(train, c), f"{c}_shares") for c in TEXT_FEATURES}
    model = _pipeline().fit(stored(_features(train, shares), "visa_model_features"))
    evaluator = MulticlassClassificationEvaluator(labelCol="_label", predictionCol="_prediction",
                                                  metricName="accuracy")
    accuracy = float(evaluator.evaluate(model.transform(_features(held_out, shares))))
    log.info("visa category model: held-out accuracy %.4f", accuracy)
    if save_to:
        base = save_to.rstrip("/")
        model.write().overwrite().save(save_to)
        for column, table in shares.items():
            table.write.mode("overwrite").parquet(f"{base}_{column}_shares")
        (facts.sparkSession.createDataFrame([(accuracy, seed, train_share)],
                                             "held_out_accuracy double, seed int, train_share double")
         .write.mode("overwrite").parquet(f"{base}_metrics"))
    return VisaModel(model, shares, accuracy, save_to)


def predict_missing_visa(trained: VisaModel, facts: DataFrame) -> DataFrame:
    """``(admission_number, predicted_visa)`` for fact rows without a category."""
    missing = _features(facts.where(F.col("visa").isNull()), trained.shares)
    return trained.model.transform(missing).select(
        "admission_number", F.col("_prediction").cast("int").alias("predicted_visa"))


def visa_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, report held-out accuracy, save the model, and predict missing categories."""
    facts = stored(fact(spark, data_dir).select(*COLUMNS), "visa_model_facts")
    trained = train_visa_model(facts, save_to=os.path.join(run_dir(spark, "visa_model"), "model"))
    return predict_missing_visa(trained, facts)
