"""Writing tables: full replacement, partitioned appends and keyed upserts.

Plain Parquet has no transactions, so a table that is rewritten as a whole
(an entity table, the history, the summary) is kept as a folder of complete
versions: each write goes to a new ``v<time>-<id>`` subfolder and readers take
the newest one that finished (Spark writes ``_SUCCESS`` last). A job stopped
mid-write leaves an unfinished version that readers ignore, so a rerun is
safe, and a table is never overwritten while it is being read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data; a folder that a stopped first write left has only hidden files."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    # like Spark's readers: a leading underscore hides a name unless it is a partition folder
    return any(not n.startswith(".") and (n[0] != "_" or "=" in n) for n in names)


def finished_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the subfolders whose write finished, in order; none if the table has no folder yet."""
    fs, p = _fs(spark, table_dir)
    found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(f.getName() for f in found if fs.exists(f.suffix("/_SUCCESS")))


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [name for name in finished_folders(spark, table_dir) if name.startswith("v")]


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a table folder, or None."""
    versions = _versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a table, or None when it has none."""
    path = latest_version_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, table_dir: str, partition_by: str | None = None) -> DataFrame:
    """Replace a table's contents and schema with ``df`` and return the stored table."""
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    if partition_by is not None:
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        # a partition column would otherwise get a type guessed from its values
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def overwrite_path(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet path with ``df`` (contents and schema) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_by: str = "ingestion_date") -> None:
    """Append to a table partitioned by ``partition_by``; new columns are accepted (schemas merge on read)."""
    df.write.mode("append").partitionBy(partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, partition_by: str = "ingestion_date") -> DataFrame:
    """Read a partitioned table with merged schemas, keeping the partition column a string."""
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    fields = [
        T.StructField(f.name, T.StringType() if f.name == partition_by else f.dataType, True) for f in merged.fields
    ]
    return spark.read.option("mergeSchema", "true").schema(T.StructType(fields)).parquet(path)


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Matched keys take the source row; unmatched source rows are added; a missing target becomes the source.

    Duplicate keys in the source are refused, so the result keeps one row per key.
    """
    dupes = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"upsert source has duplicate keys on {keys}")
    if target is None:
        return source
    incoming = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_src_{k}")) for k in keys]
    kept = target.join(incoming, cond, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet and return the whole table.

    For logs that take every entry once: a rerun adds nothing, and a rerun after a stop in the middle of
    a write adds what is missing. Keys must not be NULL. Only the key columns of stored rows are read.
    """
    spark = rows.sparkSession
    if is_written(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = rows.join(stored, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
