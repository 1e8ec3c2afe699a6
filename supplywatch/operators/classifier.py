"""A suspicious-package classifier learned from the registry's own suspicion flags.

Features are computed from record fields with built-in expressions; the model
is Spark ML's logistic regression, trained and applied on the executors. The
package id and the label are never features. A held-out set of packages
(chosen by the last hex digit of the id) measures quality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywatch.functions.text import contains_any
from supplywatch.operators.packages import CRYPTO_TERMS, PLACEHOLDER_TERMS

# Packages whose id ends in one of these hex digits are held out from training.
HOLDOUT_DIGITS = ("c", "d", "e", "f")
LABEL = "source_flagged_suspicious"


def in_holdout(package_id: Column, digits: Sequence[str] = HOLDOUT_DIGITS) -> Column:
    return F.lower(F.substring(package_id, -1, 1)).isin(list(digits))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def features(records: DataFrame) -> DataFrame:
    """Numeric features of parsed registry records (no id, no label)."""
    desc = F.coalesce(F.col("description"), F.lit(""))
    text_terms = list(CRYPTO_TERMS) + ["private", "key"]
    age = F.datediff(F.to_date("fetched_at"), F.to_date("created_at"))
    cols = {
        "f_desc_len": F.log1p(F.length(desc).cast("double")),
        "f_desc_null": _flag(F.col("description").isNull()),
        "f_desc_short": _flag(F.length(desc) < 30),
        "f_name_terms": _flag(contains_any(F.col("name"), text_terms)),
        "f_desc_terms": _flag(contains_any(F.col("description"), text_terms)),
        "f_placeholder": _flag(contains_any(F.col("description"), PLACEHOLDER_TERMS)),
        "f_verified": _flag(F.col("is_verified") == F.lit(True)),
        "f_unverified": _flag(F.col("is_verified") == F.lit(False)),
        "f_downloads": F.log1p(F.greatest(F.coalesce(F.col("downloads"), F.lit(0)), F.lit(0)).cast("double")),
        "f_stars": F.log1p(F.greatest(F.coalesce(F.col("stars"), F.lit(0)), F.lit(0)).cast("double")),
        "f_no_license": _flag(F.col("license").isNull()),
        "f_no_repo": _flag(F.col("repository_url").isNull()),
        "f_keywords": F.coalesce(F.size("keywords"), F.lit(0)).cast("double"),
        "f_name_len": F.coalesce(F.length("name"), F.lit(0)).cast("double"),
        "f_age": F.log1p(F.greatest(F.coalesce(age, F.lit(0)), F.lit(0)).cast("double")),
        "f_age_unknown": _flag(age.isNull()),
    }
    return records.select("*", *[v.alias(k) for k, v in cols.items()])


FEATURE_COLUMNS = [
    "f_desc_len", "f_desc_null", "f_desc_short", "f_name_terms", "f_desc_terms", "f_placeholder", "f_verified",
    "f_unverified", "f_downloads", "f_stars", "f_no_license", "f_no_repo", "f_keywords", "f_name_len", "f_age",
    "f_age_unknown",
]


def train(records: DataFrame) -> PipelineModel:
    """Fit the model on labelled records of packages outside the holdout."""
    train_rows = features(records.where(F.col(LABEL).isNotNull() & ~in_holdout(F.col("package_id")))).withColumn(
        "label", F.col(LABEL).cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(train_rows)


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """One row per package id: the highest suspicion probability among its records, and holdout membership."""
    scored = model.transform(features(records)).withColumn("_p", vector_to_array("probability")[1])
    return scored.groupBy("package_id").agg(F.max("_p").alias("suspicion_score")).select(
        "package_id", F.col("suspicion_score").cast("double"), in_holdout(F.col("package_id")).alias("in_holdout")
    )


def holdout_auc(model: PipelineModel, records: DataFrame) -> float | None:
    """Area under the ROC curve on labelled holdout records; None without both classes."""
    rows = features(records.where(F.col(LABEL).isNotNull() & in_holdout(F.col("package_id")))).withColumn(
        "label", F.col(LABEL).cast("double")
    )
    counts = rows.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(rows)))
