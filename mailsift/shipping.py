"""Distribute this package to executors so Python tasks can import it without installing it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from mailsift.sources.files import Location, generate_unique_name
from mailsift.sources.scratch import shared_folder

_PACKAGE = Path(__file__).parent

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to all current and future executors, once per application.

    No-op if the package was imported from an archive, since ``--py-files`` already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    zip_location = (
        Location(spark, shared_folder(spark)) / f"{generate_unique_name('package')}.zip"
    )
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)
    _shipped_app_ids.add(app_id)
