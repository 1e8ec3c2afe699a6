"""Ordered time series: snapshot deltas, download-velocity anomalies and downloads per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supplywatch.session import materialize


def snapshot_deltas(
    df: DataFrame,
    cols: Sequence[str] = ("stars", "forks"),
    order_by: Sequence[str] = ("snapshot_at", "stars", "forks"),
    partition_by: str = "repo_name",
) -> DataFrame:
    """``<col>_delta`` = change since the series' previous snapshot.

    0 with no previous row or a NULL previous value; NULL when the value
    itself is NULL. NULL series keys form one series of their own. That series
    can be large, so rows are ordered within days of ``order_by[0]``, and a
    day's first row continues from the last row of the series' day before.
    """
    values = F.struct(*cols)
    rows = df.withColumn("_day", F.to_date(order_by[0]))
    last = F.max_by(values, F.struct(*order_by)).alias("_last")
    before = F.lag("_last").over(Window.partitionBy("_key").orderBy("_day"))
    carried = (
        rows.groupBy(F.col(partition_by).alias("_key"), "_day")
        .agg(last)
        .select("_key", F.col("_day").alias("_next"), before.alias("_carried"))
    )
    within = F.lag(values).over(Window.partitionBy(partition_by, "_day").orderBy(*order_by))
    same_day = F.col(partition_by).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_next"))
    rows = rows.withColumn("_within", within).join(carried, same_day, "left")
    previous = F.coalesce("_within", "_carried")
    deltas = [(F.col(c) - F.coalesce(previous[c], F.col(c))).cast("int").alias(f"{c}_delta") for c in cols]
    return rows.select(*df.columns, *deltas)


ANOMALY_COLUMNS = [
    "package_id", "snapshot_date", "observed_at", "downloads", "download_delta", "mean_delta",
    "std_delta", "download_zscore", "is_download_anomaly",
]


def download_anomalies(
    df: DataFrame,
    key: str = "package_id",
    value: str = "downloads",
    date: str = "snapshot_date",
    time: str = "observed_at",
    threshold: float = 3.0,
    chunk: str = "hour",
    work_dir: str | None = None,
) -> DataFrame:
    """Flag readings whose change from the previous reading is an outlier for the package.

    ``download_delta`` is the change from the previous reading (by date, then
    time); mean and sample deviation cover all the package's deltas; the
    z-score is 0 throughout when the deviation is 0 or NULL; a reading is an
    anomaly when ``|z| > threshold``. Readings equal in (key, time) are copies.

    One package can hold a large share of all readings, so nothing is
    partitioned by the package alone. The series is cut into chunks of
    (package, date, ``chunk`` of time), which follow the series order; one
    shuffle by chunk drops copies (they share a chunk and sit side by side),
    and ``lag``/``lead`` run inside each chunk. The first reading of a chunk
    takes the last reading of the package's previous chunk from a small
    per-chunk table; the mean and deviation are ordinary aggregates that
    combine map-side and reach the readings through that same per-chunk
    table. The windowed readings are written once to ``work_dir`` (by default
    a fresh folder under the shared checkpoint folder) and read back, so the
    large table is scanned and shuffled once and later steps start from a
    compact columnar copy.
    """
    chunk_key = [key, date, "_chunk"]
    rows = df.select(key, date, time, value).withColumn("_chunk", F.date_trunc(chunk, F.col(time)))
    in_chunk = Window.partitionBy(*chunk_key).orderBy(F.col(time).asc())
    whole_chunk = Window.partitionBy(*chunk_key)
    windowed = (
        rows.withColumn("_prev_time", F.lag(time).over(in_chunk))
        .withColumn("_prev", F.lag(value).over(in_chunk))
        .withColumn("_first", F.row_number().over(in_chunk) == 1)
        .withColumn("_last", F.col(time) == F.max(time).over(whole_chunk))
        # a copy sits right after its original (same chunk, same time)
        .where(F.col("_prev_time").isNull() | (F.col("_prev_time") != F.col(time)))
        .drop("_prev_time")
    )
    windowed = materialize(windowed, "windowed_readings", work_dir)
    carry = Window.partitionBy(key).orderBy(F.col(date).asc(), F.col("_chunk").asc())
    chunks = (
        windowed.where(F.col("_last"))
        .select(*chunk_key, F.col(value).alias("_last_value"))
        .withColumn("_carry", F.lag("_last_value").over(carry))
        .drop("_last_value")
    )
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    deltas = windowed.join(chunks, chunk_key, "left").withColumn(
        "download_delta", (F.col(value) - prev).cast("bigint")
    )
    stats = deltas.groupBy(key).agg(
        F.avg("download_delta").alias("mean_delta"), F.stddev_samp("download_delta").alias("std_delta")
    )
    chunk_stats = chunks.select(*chunk_key).join(stats, key, "left")
    out = deltas.join(chunk_stats, chunk_key, "left")
    flat = F.col("std_delta").isNull() | (F.col("std_delta") == 0)
    z = F.when(flat, F.lit(0.0)).otherwise((F.col("download_delta") - F.col("mean_delta")) / F.col("std_delta"))
    return (
        out.withColumn("download_zscore", z)
        .withColumn("is_download_anomaly", F.abs(F.col("download_zscore")) > F.lit(threshold))
        .select(
            F.col(key).alias("package_id"), F.col(date).alias("snapshot_date"), F.col(time).alias("observed_at"),
            F.col(value).alias("downloads"), "download_delta", "mean_delta", "std_delta", "download_zscore",
            "is_download_anomaly",
        )
    )


def daily_downloads(readings: DataFrame) -> DataFrame:
    """Downloads per package and day, without gaps, from readings of its cumulative counter.

    A package's total on a day is the highest reading so far, so a counter that drops adds nothing until it
    passes its old height. Days without a reading share the increase up to the next reading equally. The
    first day has no ``daily_downloads``, and the first seven have no ``downloads_7d``. Readings without a
    value are left out; their order and repeats do not matter.

    Readings are reduced to one per package and day before the shuffle, so the windows over a package hold
    its days, however often it is read.
    """
    by_day = Window.partitionBy("package_id").orderBy("read_on")
    totals = (
        readings.where("downloads is not null")
        .groupBy("package_id", F.col("snapshot_date").alias("read_on"))
        .agg(F.max("downloads").alias("highest"))
        .withColumn("total", F.max("highest").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumns({"total_before": F.lag("total").over(by_day), "read_before": F.lag("read_on").over(by_day)})
    )
    per_day = (F.col("total") - F.col("total_before")) / F.datediff("read_on", "read_before")
    first_day = F.coalesce(F.date_add("read_before", 1), F.col("read_on"))
    days = totals.select(
        "package_id", "read_on", per_day.alias("daily_downloads"),
        F.explode(F.sequence(first_day, F.col("read_on"))).alias("day"),
    )
    in_order = Window.partitionBy("package_id").orderBy("day")
    week = F.sum("daily_downloads").over(in_order.rowsBetween(-6, Window.currentRow))
    return days.select(
        "package_id", "day", (F.col("day") == F.col("read_on")).alias("has_reading"), "daily_downloads",
        F.when(F.row_number().over(in_order) > 7, week).alias("downloads_7d"),
    )
