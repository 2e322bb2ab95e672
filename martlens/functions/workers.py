"""Make the package importable in Python workers.

Functions run by ``mapInPandas`` or ``applyInPandas`` may call helpers of
this package; executors need the package on their path.  When it is not
installed there, it is zipped once per SparkContext and shipped with
``addPyFile``, the standard way to distribute pure-Python code.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the SparkContext (once per application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="martlens-pkg-"), "martlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
