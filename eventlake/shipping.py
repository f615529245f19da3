"""Distribute this library to the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from eventlake import scratch
from eventlake.storage import files

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to all current and future executors, once per application.

    Does nothing if the library was imported from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_name = f"eventlake-code-{files.generate_unique_name()}.zip"
    zip_path = files.qualify(
        spark, files.join(scratch.get_shared_folder(spark), zip_name)
    )
    files.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
