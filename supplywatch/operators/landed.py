"""Reconciling landed pages with the records in their bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywatch.functions.json import is_json, record_count
from supplywatch.operators.feeds import page_identity
from supplywatch.operators.schemas import RAW_ENVELOPE

ENVELOPE = [f.name for f in RAW_ENVELOPE.fields]


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Landed rows with ``page_id``, their ``records`` (NULL if the body is no JSON), and whether they are late or bad.

    ``fault`` says why a page is bad: its body is no JSON, or it holds another number of records than
    was counted at landing.
    """
    pages = pages.select(*ENVELOPE)
    inspected = pages.withColumns(
        {
            "page_id": page_identity(pages),
            "records": F.when(is_json("raw_data"), record_count("raw_data")),
            "is_late": F.col("ingestion_date") != F.date_format("fetched_at", "yyyy-MM-dd"),
        }
    )
    found, counted = F.col("records").cast("string"), F.col("record_count").cast("string")
    fault = F.when(F.col("records").isNull(), F.lit("unreadable: the body is not valid JSON")).when(
        F.col("records") != F.col("record_count"),
        F.concat(F.lit("miscounted: "), found, F.lit(" records instead of "), counted),
    )
    return inspected.withColumn("fault", fault)


def reconcile_pages(inspected: DataFrame) -> DataFrame:
    """Per source and landing day: landed, repeated, late, unreadable and miscounted pages, and the records.

    Identical rows are pages landed twice; they count as repeated and nowhere else. Rows meet by their
    identity, so no page body is shuffled.
    """
    facts = ["source", "ingestion_date", "page_id", "is_late", "records", "fault"]
    pages = inspected.select(*facts).groupBy(*facts).agg(F.count(F.lit(1)).alias("copies"))
    unreadable = F.col("records").isNull()
    return pages.groupBy("source", "ingestion_date").agg(
        F.sum("copies").alias("landed_pages"),
        F.sum(F.col("copies") - 1).alias("repeated_pages"),
        F.count_if("is_late").alias("late_pages"),
        F.count_if(unreadable).alias("unreadable_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.count_if(~unreadable & F.col("fault").isNotNull()).alias("miscounted_pages"),
    )


def faulty_pages(inspected: DataFrame) -> DataFrame:
    """Each bad page once, as it was landed, with its identity and fault."""
    return inspected.where("fault is not null").select(*ENVELOPE, "page_id", "fault").distinct()
