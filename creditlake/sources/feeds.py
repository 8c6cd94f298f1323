"""Raw feed scans.

A feed is one Parquet dataset per table under a landing directory, or headed
CSV (``<feed>.csv``) where there is no Parquet. Columns
are selected in declared order and cast to the declared types, so a feed with
extra columns or wider types still yields the schema the jobs expect;
Catalyst drops the casts that are no-ops and prunes unused columns at the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import schemas
from creditlake.sources.store import CSV_OPTIONS, path_exists


def feed_path(landing_dir: str, name: str) -> str:
    return os.path.join(landing_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One raw feed with its declared column order and types."""
    schema = schemas.RAW_FEEDS[name]
    csv = os.path.join(landing_dir, f"{name}.csv")
    if not path_exists(spark, feed_path(landing_dir, name)) and path_exists(spark, csv):
        return read_feed_csv(spark, csv, name)
    df = spark.read.parquet(feed_path(landing_dir, name))
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Any table of the landing directory exactly as stored."""
    return spark.read.parquet(feed_path(landing_dir, name))


class Feeds:
    """The raw feeds of one landing directory."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_FEEDS:
            return read_feed(self.spark, self.landing_dir, name)
        raise AttributeError(name)

    def stored(self, name: str) -> DataFrame:
        return read_table(self.spark, self.landing_dir, name)


def read_feed_csv(spark: SparkSession, path: str, name: str, all_strings: bool = False) -> DataFrame:
    """A headed CSV feed.

    With ``all_strings`` every column is read as text (types are then
    enforced downstream with ``try_cast``); otherwise the declared schema is
    applied at the scan, so nothing is inferred by an extra pass over the
    data and a malformed value becomes NULL.
    """
    schema = schemas.RAW_FEEDS[name]
    if all_strings:
        schema = schemas.struct([(f.name, schemas.S) for f in schema.fields])
    return spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(path)


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Delivers a feed as headed CSV files in a new folder; :func:`read_feed_csv` reads them back unchanged.

    A file whose texts may hold line breaks is read by one task, so large feeds
    should come in many files; here each task writes its own.
    """
    feed.write.options(**CSV_OPTIONS).csv(path)
