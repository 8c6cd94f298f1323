"""The layered table store: one month-partitioned Parquet dataset per table.

Writes replace only the months a job was asked for (dynamic partition
overwrite), so a rerun of any subset of months is idempotent and leaves the
other months untouched. A requested month that comes back empty is replaced
by an empty partition rather than left stale. A job commits all its months in
one write, so a job stopped part-way leaves the previous state of every month
and simply runs again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

#: Headed CSV that gives every text back as written: all values in quotes, quotes inside doubled,
#: backslashes plain, and line breaks and blanks kept. NULL and empty text become one.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "quoteAll": True, "lineSep": "\n", "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its
    own; a cluster session without it is an error, because a machine-local
    folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="creditlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the tables one job builds from one landing directory."""
    place = spark._jvm.org.apache.hadoop.fs.Path(source)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    digest = hashlib.sha1(full.encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "creditlake", job, digest)


class Store:
    """Month-partitioned tables under ``root/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_col: str,
        months: list[dt.date],
        extra_partitions: dict[str, str] | None = None,
        file_format: str = "parquet",
        in_place: bool = False,
    ) -> DataFrame:
        """Replace ``months`` of a table with ``df`` and return the stored rows.

        ``df`` must hold only rows of ``months``. ``extra_partitions`` fixes
        leading partition values (such as a model version) above the month.
        ``file_format`` is ``parquet`` or ``csv`` (headed). With ``in_place``
        each task writes the rows that it has, one file for each of its months,
        instead of sending all rows to tasks by month first. That suits tables read
        row by row and records repeated for each month, whose tasks hold much of a month.
        """
        path = self.path(layer, table)
        for key, value in (extra_partitions or {}).items():
            path = os.path.join(path, f"{key}={value}")
        schema = df.schema
        obs = Observation()
        # Rows are dealt by month, large months over several tasks, so files follow the size of a month.
        placed = df if in_place else df.hint("rebalance", F.col(partition_col))
        observed = placed.observe(obs, F.collect_set(F.col(partition_col)).alias("months"))
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**(CSV_OPTIONS if file_format == "csv" else {"compression": "zstd"}))
            .partitionBy(partition_col)
            .format(file_format)
            .save(path)
        )
        written = set(obs.get["months"] or [])
        body = T.StructType([f for f in schema.fields if f.name != partition_col])
        for month in sorted(set(months) - written):
            self.spark.createDataFrame([], body).write.mode("overwrite").options(
                **(CSV_OPTIONS if file_format == "csv" else {})
            ).format(file_format).save(os.path.join(path, f"{partition_col}={month.isoformat()}"))
        return self.read_path(path, schema, partition_col, months, file_format)

    def read_path(
        self,
        path: str,
        schema: T.StructType,
        partition_col: str,
        months: list[dt.date] | None,
        file_format: str = "parquet",
    ) -> DataFrame:
        stored = T.StructType(
            [f for f in schema.fields if f.name != partition_col] + [schema[partition_col]]
        )
        df = self.spark.read.schema(stored).options(**(CSV_OPTIONS if file_format == "csv" else {})).format(file_format).load(path)
        if months is not None:
            df = df.where(F.col(partition_col).isin(list(months)))
        return df.select(schema.fieldNames())

    def read(
        self,
        layer: str,
        table: str,
        schema: T.StructType,
        partition_col: str,
        months: list[dt.date] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        return self.read_path(self.path(layer, table), schema, partition_col, months, file_format)
