"""Distribute this package to the executors for steps that run Python code on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from playmart import filesystem
from playmart.workspace import new_folder_path, generate_unique_name

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it doesn't need to be installed on them.

    Does nothing if the package was imported from an archive, as spark-submit has already distributed it.
    """
    sc = spark.sparkContext
    root = Path(__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(root.rglob("*.py")):
                archive.writestr(
                    path.relative_to(root.parent).as_posix(), path.read_bytes()
                )
        folder = filesystem.qualify_path(spark, new_folder_path(spark, "code"))
        name = f"{generate_unique_name(root.name)}.zip"
        filesystem.write_bytes(spark, f"{folder}/{name}", buffer.getvalue())
        sc.addPyFile(f"{folder}/{name}")
        _shipped_app_ids.add(sc.applicationId)
