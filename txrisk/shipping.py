"""Distribute the library's code to the executors."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from txrisk.sources.storage import write_scratch_file

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the library and make it importable on the executors.

    Does nothing when running from an archive, which ``--py-files`` has already distributed.
    """
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark.sparkContext.addPyFile(
        write_scratch_file(
            spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip", buffer.getvalue()
        )
    )
    _contexts_with_package.add(spark.sparkContext)
