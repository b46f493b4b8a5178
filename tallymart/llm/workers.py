"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable
from contextvars import Context
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.functions import ColumnOrName
from tallymart.llm.text import text_or_empty

PACKAGE = "tallymart"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: intermediate arrays can be up to 50 times the size of the input text.
BATCH_BYTES = 2 << 20

_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    with _prepare_lock:
        if not any(
            name.endswith(f"/{PACKAGE}.zip") for name in spark.sparkContext.listFiles
        ):
            # Executors that join later need the archive too, so it must outlive any enclosing scratch scope.
            archive_path = folders.join(
                Context().run(folders.scratch, spark, "code"), f"{PACKAGE}.zip"
            )
            folders.write_bytes(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(archive_path)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
) -> Column:
    """Apply ``func`` to batches of full texts as an Arrow UDF. Nulls are replaced with empty strings first."""
    prepare_workers(spark)
    return F.arrow_udf(lambda texts: func(texts), return_type)(text_or_empty(text_col))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    pending = [(PACKAGE, resources.files(PACKAGE))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
