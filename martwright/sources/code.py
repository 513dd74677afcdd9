"""Distribute this library to the executors for the few steps that run Python there."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from martwright.sources.files import write_bytes
from martwright.sources.scratch import make_scratch_folder

_CONTEXTS_WITH_LIBRARY = WeakSet()
_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    with _LOCK:
        # If the library is running from an archive, that archive was already submitted with the job.
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{make_scratch_folder(spark, 'code')}/martwright-modules.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
