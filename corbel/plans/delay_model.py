"""Late-arrival risk: a logistic regression over carrier, airports, date and scheduled times.

The model learns the chance that a flight arrives more than fifteen minutes late. Rows
are split into training and held-out sets by a hash of the row, so the split does not
depend on partitioning and a repeated row always falls on the same side (no leakage of
copies into the held-out set). Training is Spark ML's distributed L-BFGS: each iteration
is one aggregate of gradients over the partitions, so it scales with the cluster.

The regularization strength is picked from a small grid on a validation part of the
training rows, by log-loss, so the model does not fit noise when the features carry
little signal. The regressions are fitted to ``FIT_ROWS`` training rows at most, drawn by
hash; a few hundred coefficients gain nothing from more.

Every flight is scored, so the output grows with the table: ``split`` tells whether the
row trained the model (``train``), was held out (``test``), or has no known arrival delay
(``unlabeled``, the rows the model exists for).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.sources.tables import read_table

LATE_MINUTES = 15
# Training rows that the regressions are fitted to, at most (about).
FIT_ROWS = 5_000_000
# Columns that the model reads or returns; rows equal in all of them fall on the same side of the split.
READ = ["year", "month", "daymonth", "dayweek", "carrier", "origin", "dest", "crsdeptime", "crsarrtime", "arrdelay"]
# Model inputs, all treated as categories: carrier, airports, month, weekday, scheduled hours.
CATEGORICAL = ["f_carrier", "f_origin", "f_dest", "f_month", "f_dayweek", "f_dep_hour", "f_arr_hour"]


def _hour(column: str):
    """Scheduled hour of an hhmm time, as a category label."""
    return F.floor(F.col(column) / 100).cast("int").cast("string")


def _features(flights: DataFrame, late: int) -> DataFrame:
    """The flight's identifying columns, its category labels, the label and a split bucket."""
    return flights.select(
        "year",
        "month",
        "daymonth",
        "carrier",
        "origin",
        "dest",
        "crsdeptime",
        F.col("carrier").alias("f_carrier"),
        F.col("origin").alias("f_origin"),
        F.col("dest").alias("f_dest"),
        F.col("month").cast("string").alias("f_month"),
        F.col("dayweek").cast("string").alias("f_dayweek"),
        _hour("crsdeptime").alias("f_dep_hour"),
        _hour("crsarrtime").alias("f_arr_hour"),
        (F.col("arrdelay") > late).cast("double").alias("label"),
        F.pmod(F.xxhash64(*READ), F.lit(100)).alias("bucket"),
        F.xxhash64(F.lit("fit"), *READ).alias("draw"),
    )


REG_PARAMS = [0.001, 0.01, 0.1, 1.0]


def feature_pipeline() -> Pipeline:
    """Index and one-hot encode carrier, airports, month, weekday and scheduled hours.

    One multi-column indexer learns every vocabulary in a single pass; unknown and NULL
    labels get an extra index of their own. The encoder reads the vocabulary sizes from
    the indexer's metadata, so it needs no pass of its own.
    """
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(
        inputCols=indexed, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep", dropLast=False
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler])


def tuned_regression(seed: int = 42, parallelism: int = 4) -> TrainValidationSplit:
    """Logistic regression with its regularization chosen on a validation split by log-loss.

    Each candidate is one distributed L-BFGS fit (candidates run concurrently); the best
    is refitted on all training rows.
    """
    model = LogisticRegression(maxIter=25, tol=1e-4, elasticNetParam=0.0, labelCol="label")
    grid = ParamGridBuilder().addGrid(model.regParam, REG_PARAMS).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    return TrainValidationSplit(
        estimator=model,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        trainRatio=0.8,
        seed=seed,
        parallelism=parallelism,
    )


def delay_risk_model(flights: DataFrame, late: int = LATE_MINUTES, holdout_percent: int = 20, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Fit on the training rows and score every flight with ``p_late``.

    The feature stages are fitted once, to all training rows; about ``fit_rows`` of their vectors are persisted (memory, then
    disk) while the candidate regressions iterate over them, and released afterwards.
    """
    rows = _features(flights, late)
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(F.col("bucket") < holdout_percent, "test")
        .otherwise("train")
    )
    rows = rows.withColumn("split", split)
    training = rows.where(F.col("split") == "train")
    features = feature_pipeline().fit(training)
    parts = -(-training.count() // fit_rows)
    drawn = training.where(F.pmod("draw", F.lit(max(parts, 1))) == 0)
    vectors = features.transform(drawn).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        regression = tuned_regression().fit(vectors).bestModel
    finally:
        vectors.unpersist()
    scored = regression.transform(features.transform(rows))
    return scored.select(
        "year",
        "month",
        "daymonth",
        "carrier",
        "origin",
        "dest",
        "crsdeptime",
        "split",
        F.col("label").cast("int").alias("late"),
        vector_to_array("probability")[1].alias("p_late"),
    )


def delay_risk_model_at(spark: SparkSession, root: str) -> DataFrame:
    return delay_risk_model(read_table(spark, root, "flights"))
