"""Predict whether a second caller confirms a call, from the call's own features.

A Spark ML pipeline (index and one-hot encode the categorical features, impute
missing numbers, logistic regression on log-scaled sizes) trained and scored in
the cluster; the hold-out split is by sample, so no sample contributes to both
sides. On held-out samples this scored better than deeper tree ensembles, which
overfit the weak per-call signal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.session import materialize

CATEGORICAL = ["Type", "Caller", "Chr"]
# Numeric features; length and probe count enter on a log scale.
NUMERIC = ["length", "Score", "NumProbes", "problematic_regions_Overlap"]
SUPPORT_THRESHOLD = 0.5


def support_features(cnv_db: DataFrame) -> DataFrame:
    """Labelled rows: calls with a second-caller value; label = value >= 0.5."""
    return (cnv_db.filter(F.col("Two_Algorithm_Overlap").isNotNull())
            .withColumn("length", F.log((F.col("End") - F.col("Start") + 1).cast("double")))
            .withColumn("Score", F.col("Score").cast("double"))
            .withColumn("NumProbes", F.log1p(F.greatest(F.col("NumProbes").cast("double"), F.lit(0.0))))
            .withColumn("label", (F.col("Two_Algorithm_Overlap") >= SUPPORT_THRESHOLD).cast("double")))


def is_held_out(sample_col: str = "SampleID"):
    """Test rows: samples whose ID ends in the digit 0 or 1."""
    return F.col(sample_col).rlike("[01]$")


def support_pipeline(max_iter: int = 100, reg_param: float = 0.001) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    asm = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC] + [f"{c}_vec" for c in CATEGORICAL],
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param)
    return Pipeline(stages=[*idx, ohe, imp, asm, lr])


def score_held_out(cnv_db: DataFrame) -> DataFrame:
    """Train on samples outside the hold-out; held-out rows with ``label`` and ``p_support``.

    The features are written first, as every fitting step reads them again.
    """
    rows = materialize(support_features(cnv_db))
    model = support_pipeline().fit(rows.filter(~is_held_out()))
    scored = model.transform(rows.filter(is_held_out()))
    return scored.withColumn("p_support", vector_to_array("probability").getItem(1))


def call_support_scores(cnv_db: DataFrame) -> DataFrame:
    """Every held-out row once, with the probability that a second caller confirms it."""
    return score_held_out(cnv_db).select("SampleID", "CNV_ID", "called_at", "p_support")


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_support`` against ``label``, computed by Spark."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_support", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col("p_support").cast("double"),
                                     F.col("label").cast("double")))
