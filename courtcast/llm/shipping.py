"""Gives executors the package's own modules, which functions in their tasks import."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import courtcast

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python files, once per application.

    Does nothing where the package was itself started from an archive (``--py-files``).
    """
    context = spark.sparkContext
    folder = os.path.dirname(courtcast.__file__)
    if context.applicationId in _shipped or not os.path.isdir(folder):
        return
    work = tempfile.mkdtemp(prefix="courtcast-sources-")  # executors fetch the archive from here, at any time
    atexit.register(shutil.rmtree, work, ignore_errors=True)
    sources = os.path.join(work, "sources", "courtcast")
    shutil.copytree(folder, sources, ignore=shutil.ignore_patterns("__pycache__"))
    context.addPyFile(shutil.make_archive(os.path.join(work, "courtcast"), "zip", os.path.dirname(sources)))
    _shipped.add(context.applicationId)
