"""The suspicious-package classifier job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywatch.operators import classifier, feeds
from supplywatch.plans.inputs import raw
from supplywatch.session import materialize, new_run_dir
from supplywatch.sources.raw import micros_lit, newest_fetch_micros

log = logging.getLogger(__name__)


def suspicious_package_classifier(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Score each package of the newest snapshot as suspicious, learning from every snapshot's flags.

    Holdout packages are never trained on; the holdout ROC AUC is logged and
    stored with the run as ``<report_dir>/classifier_quality``.
    """
    package_log = raw(spark, folder, "package_raw")
    report_dir = report_dir or new_run_dir(spark, "classifier")
    # fitting the scaler, training, scoring and evaluating all read the records: parse them once
    records = materialize(feeds.parse_packages(package_log), "classifier_records", report_dir)
    model = classifier.train(records)
    newest = newest_fetch_micros(package_log)
    newest_records = records.where(F.col("fetched_at") == micros_lit(newest)) if newest is not None else records.limit(0)
    auc = classifier.holdout_auc(model, newest_records)
    log.info("suspicious package classifier: holdout ROC AUC %s", auc)
    spark.createDataFrame([(auc,)], "holdout_auc double").write.mode("overwrite").parquet(f"{report_dir}/classifier_quality")
    return classifier.score(model, newest_records)
