"""Working tables of the corpus operations."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources.store import shared_root

#: The most rows of a few narrow columns that a join may broadcast: some tens of megabytes.
BROADCAST_ROWS = 300_000


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for this run in the cluster's shared folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared folder and read back: computed once, with no lineage."""
    path = new_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small_side(keys: DataFrame) -> DataFrame:
    """``keys``, stored and marked for broadcast only if they are few; else joins shuffle them."""
    keys = stored(keys, "join-side")
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def summed(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the float64 arrays in ``partials`` (one binary column), added up on the executors."""
    return (
        partials.rdd.map(lambda row: np.frombuffer(row[0]).reshape(shape)).treeAggregate(np.zeros(shape), np.add, np.add)
    )
