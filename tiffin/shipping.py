"""Distribute this package to the executors so their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tiffin import folders

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package's source files and send them to the executors, once per application.

    Call this before defining a UDF that uses the package. It is a no-op if the package was loaded
    from an archive, as with ``--py-files``, because the executors already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{folders.create_scratch_folder(spark, 'library')}/tiffin-{folders.unique_name()}.zip"
        folders.create_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
