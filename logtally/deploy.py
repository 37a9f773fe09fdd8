"""Make this package importable in the Python workers of the executors.

Functions that run Python on the executors (pandas UDFs, mapInPandas,
foreachPartition) refer to code in this package. When the application was not
submitted with the package on ``--py-files``, the package is zipped once per
SparkContext and added with ``addPyFile``, which ships it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _zip_package() -> str:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    fd, path = tempfile.mkstemp(prefix="logtally-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per SparkContext."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    sc.addPyFile(_zip_package())
    _SHIPPED.add(key)
