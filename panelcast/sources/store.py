"""Writing tables in the bucketed layout, rewriting only the buckets a batch touches.

A table folder is a Parquet dataset partitioned by ``bucket`` (a hash of
the key's leading columns, see ``warehouse.BUCKET_KEYS``), each bucket
sorted by key.  An upsert reads the buckets its batch touches, merges and
overwrites just those partitions (dynamic partition overwrite).  Spark
stages the new files and moves finished partitions into place one at a time
at job commit.  A job killed before that leaves the table as it was; one
killed during it leaves some partitions updated, and a rerun updates the
rest.  The write that creates a table is marked when it begins and when it
ends (``create_table``), so that a table left incomplete isn't taken for a
whole one but written again.
Observations are divided by date as well, so new rows don't rewrite old years.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from panelcast.session import checkpoint_root
from panelcast.sources.tables import is_missing_path
from panelcast.sources.warehouse import part_of


def layout_of(stored: DataFrame | None, table: str, n_buckets: int | None = None) -> Column:
    """The part a row belongs to, by the layout that ``stored`` (from ``read_raw``) was written in.

    The names of the parts hold the bucket count, so later runs need not know
    it; ``n_buckets`` counts only for a table not written yet.
    """
    row = None if stored is None else stored.select("bucket").first()
    if row is None:
        return part_of(table, n_buckets)
    bucket, _, span = row["bucket"].partition("-")
    return part_of(table, int(bucket.split("of")[1]), single_years=bool(span) and not span.startswith("from"))


def write_bucketed(df: DataFrame, path: str, table: str, key: list[str],
                   only: list | None = None, keep_empty: bool = False, part: Column | None = None,
                   vacated: list | None = None) -> None:
    """Overwrite the buckets of ``df`` at ``path`` (all of them, or those in ``only``).

    ``part`` is the layout, by default that of a new table with the usual bucket count.

    Dynamic overwrite replaces only partitions that receive rows.  When a
    rewrite can leave a bucket of ``only`` without rows (a row moved or was
    withdrawn), ``keep_empty`` adds one marker row per rewritten bucket, with
    every column NULL, so the bucket is still replaced; readers skip rows
    without a panel.  ``vacated`` names further buckets to replace in that way.
    """
    if only is not None and not only:
        return
    out = df.withColumn("bucket", part_of(table) if part is None else part)
    if only is not None:
        out = out.where(F.col("bucket").isin(only))
    marked = (only or [] if keep_empty else []) + (vacated or [])
    if marked:
        marks = df.sparkSession.createDataFrame([(b,) for b in marked], "bucket string")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]
        out = out.unionByName(marks.select(*nulls, "bucket"))
    # Rebalance (not repartition) by bucket: adaptive execution splits a
    # bucket that is too large for one task into several files and merges
    # small ones, so a hot bucket never lands on a single writer.
    (out.hint("rebalance", "bucket").sortWithinPartitions("bucket", *key)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(path))


def _marker(spark: SparkSession, path: str, name: str):
    """A file beside a table's parts that readers ignore, with its file system."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path, name)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def _has_marker(spark: SparkSession, path: str, name: str) -> bool:
    files, file = _marker(spark, path, name)
    return files.exists(file)


def _set_marker(spark: SparkSession, path: str, name: str) -> None:
    files, file = _marker(spark, path, name)
    files.create(file, True).close()


def create_table(df: DataFrame, path: str, table: str, key: list[str], part: Column) -> None:
    """Write a table that does not exist yet, or that a stopped first write left incomplete.

    Of the latter nothing remains: its parts are replaced, or emptied if
    ``df`` has no rows for them.
    """
    spark = df.sparkSession
    _set_marker(spark, path, "_first_write_begun")
    left = read_raw(spark, path)
    parts = [] if left is None else [r["bucket"] for r in left.select("bucket").distinct().collect()]
    write_bucketed(df, path, table, key, part=part, vacated=parts)
    _set_marker(spark, path, "_first_write_ended")


def is_whole(spark: SparkSession, path: str) -> bool:
    """Whether no first write of the table at ``path`` was stopped before its end."""
    return not _has_marker(spark, path, "_first_write_begun") or _has_marker(spark, path, "_first_write_ended")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"


def read_raw(spark: SparkSession, path: str) -> DataFrame | None:
    """The files at ``path`` with their partition column; None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A table written without rows has a folder but no file to take the columns from.
        if is_missing_path(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def parts_of(rows: DataFrame, part: Column) -> list[str]:
    """The parts of a table that ``rows`` fall in; they are few, whatever the number of rows."""
    return sorted(rows.agg(F.collect_set(part)).first()[0])


def read_buckets(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 buckets: list | None = None) -> DataFrame | None:
    """Rows of a bucketed table, all of them or only ``buckets`` (pruned by folder).

    Bucket marker rows are skipped.  A table not written yet reads as an
    empty frame of ``schema``, or as None when no schema is given.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    df = read_raw(spark, path)
    if df is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return rows_in(df, schema, buckets)


def rows_in(df: DataFrame, schema: T.StructType | None = None, buckets: list | None = None) -> DataFrame:
    """The rows of a table from ``read_raw``, without markers, all or only those in ``buckets``."""
    if buckets is not None:
        df = df.where(F.col("bucket").isin(buckets))
    if "panel" in df.columns:
        df = df.where(F.col("panel").isNotNull())
    if schema is None:
        return df.drop("bucket")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
