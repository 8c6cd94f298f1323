"""A local Spark session for running the jobs on one machine."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app: str = "creditlake", driver_memory: str = "8g"
) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution and the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
