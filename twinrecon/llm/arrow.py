"""Running a Python function over texts in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import gc
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from .._compat import quote

# Characters of text handled, and returned, at a time by one Python worker.
CHUNK_CHARS = 2_000_000
# Rows that Spark passes to a Python worker at a time.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ready the session for Python functions over texts.

    Batches are counted in rows, and texts can be long, so larger batches than
    ``BATCH_ROWS`` are set down to it for the session.  Once per application, this package is sent
    to the executors, which need not have it installed.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="twinrecon-code-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def chunks(keys: list, texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Split a batch so that each part holds about ``limit`` characters, or one longer text."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > limit:
            yield keys[start:i], texts[start:i]
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield keys[start:], texts[start:]


def release_memory() -> None:
    """Give memory that a finished task no longer uses back to the system.

    Python workers outlive their tasks, and several of them may wait while others run.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    prepare: Callable[[], Callable[..., Iterable[tuple]]],
    with_ids: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row per document: its id and what a function of its text returns.

    ``prepare`` is called once in each task.  The function it returns takes a list of
    texts (NULL as empty) and gives one tuple per text, in order, with the columns
    that ``schema`` names; using ``with_ids``, it takes the documents' ids as a second
    list.  A list holds about ``chunk_chars`` characters.  What it keeps between lists ends
    with the task.  No shuffle takes place.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(quote(id_col)).alias("key"), F.coalesce(F.col(quote(text_col)), F.lit("")).alias("text"))
    results = _parse_datatype_string(schema)
    out = StructType([docs.select(F.col(quote(id_col))).schema[0], *results.fields])

    def results_of(batches: Iterator[pa.RecordBatch], rows_of: Callable[..., Iterable[tuple]]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(out)
        for batch in batches:
            for keys, texts in chunks(batch.column("key").to_pylist(), batch.column("text").to_pylist(), chunk_chars):
                rows = rows_of(texts, keys) if with_ids else rows_of(texts)
                columns = [keys, *map(list, zip(*rows))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from results_of(batches, prepare())
        finally:
            release_memory()

    return source.mapInArrow(run, out)
