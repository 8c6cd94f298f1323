"""Making this package importable in the Python workers of a cluster."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_archives: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Sends this package's source to the executors, once for each application.

    The driver serves the archive for as long as it runs, so that executors
    that start later get it too.
    """
    app = spark.sparkContext.applicationId
    if app in _archives:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package)
    _archives[app] = tempfile.TemporaryDirectory(prefix=f"{name}-")
    base = os.path.join(_archives[app].name, name)
    spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), name))
