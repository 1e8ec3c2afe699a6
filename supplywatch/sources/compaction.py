"""Compacting a raw log: repeated and expired pages go, small files are merged, readers never see half a log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.functions.timestamps import date_lit
from supplywatch.session import materialize
from supplywatch.sources.sinks import replace_table

#: About how many bytes of page text go into one file.
FILE_BYTES = 512 * 1024 * 1024


def compact_log(
    log: DataFrame, table_dir: str, as_of: str | dt.date | dt.datetime, days: int = 365, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write the compacted ``log`` as the new version of the table at ``table_dir`` and return what became of its pages.

    Every distinct row that has not expired is kept once, with all columns as stored; NULL equals NULL. A row
    expires ``days`` before ``as_of`` by its ``ingestion_date``, and never if that is no date. The result has
    one row per ``ingestion_date`` of ``log``: ``pages_before`` = ``expired_pages`` + ``repeated_pages`` +
    ``pages_after``.

    A day's pages are dealt by their content to as many files as its size asks for. Copies meet there, so one
    shuffle both drops them and merges the day's small files, however large a day is. Every file has a task of
    its own, so no task holds more than one file's pages. The version counts once
    it is complete; after a stop readers still find the one before, and the job can simply run again.
    """
    is_expired = F.coalesce(F.col("ingestion_date").try_cast("date") < F.date_sub(date_lit(as_of), days), F.lit(False))
    stored = log.groupBy(F.col("ingestion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("pages_before"),
        F.count_if(is_expired).alias("expired_pages"),
        F.greatest(F.lit(1), F.ceil(F.sum(F.octet_length("raw_data")) / file_bytes)).alias("files"),
    )
    stored = materialize(stored, "log-days")
    # one row per day of the log, so this side stays small
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    live = stored.where("pages_before > expired_pages")
    first_file = F.coalesce(F.sum("files").over(earlier), F.lit(0))
    files = live.agg(F.sum("files")).first()[0] or 1
    live = live.select("day", "files", first_file.alias("first_file"))
    split = log.where(~is_expired).join(F.broadcast(live), F.col("ingestion_date").eqNullSafe(F.col("day")))
    file_number = (F.col("first_file") + F.pmod(F.xxhash64(*log.columns), "files")).cast("int")
    dealt = split.select(*log.columns, file_number.alias("file_number"))
    kept = dealt.repartitionById(int(files), "file_number").distinct().select(*log.columns)
    after = replace_table(kept, table_dir, partition_by="ingestion_date")
    after = after.groupBy(F.col("ingestion_date").alias("kept_day")).agg(F.count(F.lit(1)).alias("kept"))
    pages_after = F.coalesce("kept", F.lit(0).cast("long"))
    return stored.join(after, F.col("day").eqNullSafe(F.col("kept_day")), "left").select(
        F.col("day").alias("ingestion_date"), "pages_before", "expired_pages",
        (F.col("pages_before") - F.col("expired_pages") - pages_after).alias("repeated_pages"), pages_after.alias("pages_after"),
    )
