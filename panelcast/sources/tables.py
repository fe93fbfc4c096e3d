"""Typed reads of the stored tables.

Each table is read with its declared schema, so a file written with a
different layout fails loudly instead of drifting.  A table folder that
does not exist yet reads as an empty DataFrame of the same schema, which
lets the first run of a pipeline and every later run share one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from panelcast import schemas
from panelcast.functions.expressions import nan_to_null


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written at the path yet."""
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table at ``path`` with ``schema`` (a schema or a table name)."""
    if isinstance(schema, str):
        schema = schemas.TABLE_SCHEMAS[schema]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return empty(spark, schema)
        raise
    # In the store writer's layout, rows without a panel are bucket markers, not data.
    if "bucket" in df.columns and "panel" in schema.fieldNames():
        df = df.where(F.col("panel").isNotNull())
    return df.select(*[F.col(f.name) for f in schema.fields])


def scan_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observations with NaN read as NULL (a missing value)."""
    obs = read_table(spark, path, schemas.OBSERVATIONS)
    return obs.withColumn("value", nan_to_null(F.col("value")))
