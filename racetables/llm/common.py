"""Small helpers that several operators share."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.session import shared_dir

SLICE_ROWS = 256
_ROW_BITS = 40  # for places in one file; the rest numbers the files
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}  # where each application's workers get the package from, until Python ends


def on_workers(df: DataFrame) -> DataFrame:
    """``df``, once Spark has handed this package to the Python workers of its session."""
    context = df.sparkSession.sparkContext
    if context.applicationId in _SHIPPED:
        return df
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.TemporaryDirectory()
    archive = Path(folder.name) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for file in sorted(package.rglob("*.py")):
            packed.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED[context.applicationId] = folder
    return df


def release_memory() -> None:
    """Give freed memory back to the system, as workers stay for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task holds does not follow Spark's batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    release_memory()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the shared folder of the session."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back: a lost executor costs no recomputation."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from the columns of ``df``."""
    while name in df.columns:
        name += "_"
    return name


def numbered_rows(table: DataFrame, folder: str) -> DataFrame:
    """(row long, doc struct): the rows of ``table``, each with a number that is the same whenever it is
    read, made of its file's number and its place in the file.  A table that isn't read straight from
    files is first stored in ``folder``."""
    if table._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        table = stored(table, folder)
    placed = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("doc"),
                          F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = sorted(r["file"] for r in placed.select("file").distinct().collect())
    numbers = table.sparkSession.createDataFrame([(f, n << _ROW_BITS) for n, f in enumerate(files)], "file string, first long")
    return placed.join(F.broadcast(numbers), "file").select((F.col("first") + F.col("at")).alias("row"), "doc")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
