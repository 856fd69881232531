"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import tessera

_NAME = "tessera_code.zip"


def share_code(spark: SparkSession) -> None:
    """Send the package's sources to the workers, once per application.

    Workers can then import it even where it isn't installed, and keep what its
    modules cache (vocabularies, merged words) from one task to the next.
    """
    context = spark.sparkContext
    if any(path.endswith(_NAME) for path in context.listFiles):
        return
    root = os.path.dirname(tessera.__file__)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), _NAME)
    with zipfile.ZipFile(target, "w") as bundle:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(target)
