"""Spark session setup for operators that run Python on the executors."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.llm.arrays import BATCH_BYTES
from tillhouse.session import apply_tuning_defaults
from tillhouse.sources.folders import create_scratch_folder

# Spark's default batch sizes assume small rows. With documents they use hundreds of MB per task.
_DEFAULT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_apps_with_library: set[str] = set()
_library_upload_lock = Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship this library to the executors and apply defaults for unset tuning options.

    These options affect only performance, not results.
    """
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _library_upload_lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _apps_with_library:
            folder = create_scratch_folder(spark, "code")
            zip_name = f"tillhouse-{uuid.uuid4().hex}.zip"
            folder.write_note(zip_name, _build_library_zip())
            spark.sparkContext.addPyFile((folder / zip_name).path)
            _apps_with_library.add(app_id)
    return apply_tuning_defaults(spark)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query to limit disk usage in multi-pass jobs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _build_library_zip() -> bytes:
    root = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    return buffer.getvalue()
