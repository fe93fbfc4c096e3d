"""A folder of tables: ``<root>/<table>.parquet``, each a Parquet file or dataset folder.

This is the only naming convention the jobs share.  Tables written by the
jobs are Parquet datasets partitioned by ``bucket``, a hash of the key's
leading columns (and, for observations, the date), so that an upsert rewrites only the buckets its batch
touches (dynamic partition overwrite) and later reads can prune by bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.sources.tables import read_table, scan_observations

# Columns hashed into a table's bucket, and the default bucket count.
BUCKET_KEYS = {
    "macro_observations": ["panel", "series_id"],
    "observation_vintages": ["panel", "series_id"],
    "series_catalog": ["panel", "series_id"],
    "feature_store": ["panel"],
    "monthly_features": ["panel"],
    "month_ends": ["panel"],
    "panel_bounds": ["panel"],
    "requests": ["panel", "series_id"],
    "responses": ["panel", "series_id"],
    "quarantine": ["panel", "series_id"],
    "base_catalog": ["panel", "series_id"],
    "base_observations": ["panel", "series_id"],
    "catalog_rows": ["panel", "catalog_id"],
}
DEFAULT_BUCKETS = 64
# Tables that also divide rows by the date in a key column, with their default bucket count.
DATED = {"macro_observations": ("date", 8), "base_observations": ("date", 8), "observation_vintages": ("date", 8)}
# Dates before this year are divided by decade, as they hardly change any more, later ones by year.
SINGLE_YEARS_FROM = 2020
# Rows of a bucket, over all years, that a new table of known size aims at, and its most buckets.
BUCKET_ROWS, MOST_BUCKETS = 2_000_000, 4_096


def bucket_of(keys: list[str], n_buckets: int = DEFAULT_BUCKETS) -> "F.Column":
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def buckets_for(table: str, rows: DataFrame) -> int:
    """The bucket count that suits a new table made from ``rows``."""
    if table not in DATED:
        return DEFAULT_BUCKETS
    return min(MOST_BUCKETS, rows.count() // BUCKET_ROWS + 1)


def part_of(table: str, n_buckets: int | None = None, single_years: bool = False) -> "F.Column":
    """The part of ``table`` that a row's key puts it in, such as ``3of8-from1990``.

    The name holds the bucket, the bucket count and the first year of the part.
    Stores written with a part for every year (``single_years``) name it alone.
    """
    date, usual = DATED.get(table, (None, DEFAULT_BUCKETS))
    n = n_buckets or usual
    bucket = F.concat(bucket_of(BUCKET_KEYS[table], n).cast("string"), F.lit(f"of{n}"))
    if date is None:
        return bucket
    year = F.year(date)
    first = F.when(year < SINGLE_YEARS_FROM, year - F.pmod(year, F.lit(10))).otherwise(year)
    return F.concat_ws("-", bucket, year if single_years else F.concat(F.lit("from"), first.cast("string")))


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), schemas.TABLE_SCHEMAS[name])

    def observations(self, spark: SparkSession) -> DataFrame:
        """Observations with NaN read as NULL."""
        return scan_observations(spark, self.path("macro_observations"))
