"""Chance that a PO line's first delivery is late, learnt from past deliveries.

Only what is known when the order is placed is used: supplier, item category,
warehouse and region, order month, the promised lead time, quantity and
price.  A logistic regression over one-hot attributes and scaled numbers is
trained in Spark ML on lines ordered before a cut date and scores the lines
ordered from that date on; the fitted model is saved together with its
quality on those later, held-out lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.session import checkpoint_root

CATEGORICAL = ["supplier_code", "category", "warehouse_code", "region", "order_month"]
NUMERIC = ["promised_days", "log_qty", "log_price"]


def delivery_examples(fact: DataFrame, suppliers: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Delivered lines with a promise: order-time features and the label late = 1 - on time."""
    lines = (fact.where(F.col("first_receipt_date").isNotNull() & F.col("promised_date").isNotNull())
             .join(suppliers.select("supplier_key", "supplier_code"), "supplier_key")
             .join(items.select("item_key", "category"), "item_key")
             .join(warehouses.select("warehouse_key", "warehouse_code", "region"), "warehouse_key"))
    return lines.select(
        "po_number", "po_line", "order_date",
        F.coalesce("supplier_code", F.lit("?")).alias("supplier_code"),
        F.coalesce("category", F.lit("?")).alias("category"),
        F.coalesce("warehouse_code", F.lit("?")).alias("warehouse_code"),
        F.coalesce("region", F.lit("?")).alias("region"),
        F.month("order_date").cast("string").alias("order_month"),
        F.datediff("promised_date", "order_date").cast("double").alias("promised_days"),
        F.log1p(F.greatest(F.coalesce(F.col("ordered_qty"), F.lit(0)), F.lit(0)).cast("double")).alias("log_qty"),
        F.log1p(F.greatest(F.coalesce(F.col("unit_price"), F.lit(0)), F.lit(0)).cast("double")).alias("log_price"),
        (1 - F.col("is_on_time")).cast("double").alias("late"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    numbers = VectorAssembler(inputCols=NUMERIC, outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="numbers_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["numbers_scaled"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="late", regParam=0.001, elasticNetParam=0.0,
                               maxIter=50)
    return Pipeline(stages=[*indexers, encoder, numbers, scaler, features, model])


def train_and_score(spark: SparkSession, examples: DataFrame, cut: dt.date, model_path: str | None = None
                    ) -> tuple[DataFrame, dict]:
    """Fit on lines ordered before `cut`, score lines ordered on or after it.

    Returns the scored lines (po_number, po_line, late_probability) and the
    held-out quality; with `model_path` the model and its quality are saved.
    """
    # Every stage's fit and every solver iteration reads the examples; materialise them once.
    checkpoint_root(spark)
    examples = examples.checkpoint(eager=True)
    train = examples.where(F.col("order_date") < F.lit(cut))
    later = examples.where(F.col("order_date") >= F.lit(cut))
    fitted = _pipeline().fit(train)
    scored = fitted.transform(later).select(
        "po_number", "po_line", "late",
        vector_to_array("probability")[1].cast("double").alias("late_probability"))
    quality = {"cut_date": cut.isoformat()}
    summary = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("late").alias("rate"),
                         F.avg("late_probability").alias("mean_p")).first()
    quality.update({"scored_lines": int(summary["n"]), "late_rate": summary["rate"],
                    "mean_probability": summary["mean_p"]})
    if summary["n"] and summary["rate"] not in (0.0, 1.0, None):
        quality["auc"] = BinaryClassificationEvaluator(
            rawPredictionCol="late_probability", labelCol="late", metricName="areaUnderROC").evaluate(scored)
    if model_path:
        fitted.write().overwrite().save(f"{model_path}/model")
        spark.createDataFrame([(k, None if v is None else str(v)) for k, v in quality.items()],
                              "metric string, value string").coalesce(1).write.mode("overwrite").json(
            f"{model_path}/quality")
    return scored.select("po_number", "po_line", "late_probability"), quality


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")
