"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and decides over all of them. Its
result is written as Parquet to the checkpoint folder and read again, so that a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplywatch.llm import byte_convnet, decontamination, jaccard_join, mixture, personal_data
from supplywatch.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the byte network, trained on the folder's labels, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return byte_convnet.accepted(docs, byte_convnet.train_on_labels(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return jaccard_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that sources reach their target weights; ``copies`` says how often each is taken."""
    return mixture.mix_documents(docs)


STAGES = [
    ("good quality", keep_good_quality),
    ("one per near-duplicate group", keep_one_of_each_group),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("no personal data", redact_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from ``folder``'s documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
