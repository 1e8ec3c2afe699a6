"""The suspicious-package classifier: holdout separation and held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplywatch.operators import classifier, feeds
from supplywatch.plans.classify import suspicious_package_classifier
from supplywatch.sources.raw import read_table


def test_scores_cover_the_newest_snapshot_and_rank_well(spark, sf001, tmp_path):
    scores = suspicious_package_classifier(spark, sf001, report_dir=str(tmp_path))
    rows = scores.collect()
    assert len(rows) == len({r.package_id for r in rows})
    assert all(0.0 <= r.suspicion_score <= 1.0 for r in rows)
    assert all(r.in_holdout == (r.package_id[-1].lower() in "cdef") for r in rows)
    auc = spark.read.parquet(str(tmp_path / "classifier_quality")).first().holdout_auc
    assert auc is not None and auc >= 0.70


def test_training_never_sees_holdout_packages(spark, sf001):
    records = feeds.parse_packages(read_table(spark, sf001, "package_raw")).cache()
    held_out = F.lower(F.substring("package_id", -1, 1)).isin("c", "d", "e", "f")
    label = F.col(classifier.LABEL)
    flipped = records.withColumn(classifier.LABEL, F.when(held_out, ~label).otherwise(label))

    def weights(rows):
        return classifier.train(rows).stages[-1].coefficients.toArray().round(6).tolist()

    assert weights(flipped) == weights(records)
    assert weights(records.withColumn(classifier.LABEL, F.when(held_out, label).otherwise(~label))) != weights(records)
    records.unpersist()
